import re

import numpy as np
import pandas as pd
import xxhash
from datasets import sf
from marketlens.llm import simhash_dedup
from odd_rows import by_id, documents


def plain_fingerprint(text):
    """Bit by bit, as the definition says."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, radius=2):
    """Smallest reachable id of each id, by comparing all pairs."""
    ids, values = list(prints), np.array(list(prints.values()), np.uint64)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, i in enumerate(ids):
        for j in np.flatnonzero(np.bitwise_count(values[:k] ^ values[k]) <= radius):
            a, b = find(i), find(ids[j])
            root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def check(docs):
    texts = {row.doc_id: row.text for row in docs.collect()}
    prints = {i: plain_fingerprint(text) for i, text in texts.items()}
    found = by_id(simhash_dedup.near_duplicates(docs))
    groups = plain_groups(prints)
    assert {i: (row["fingerprint"], row["component_id"]) for i, row in found.items()} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts}


def test_documents_match_the_definition(spark):
    check(spark.read.parquet(sf("sf0.001") + "/documents.parquet"))


def test_odd_rows(spark):
    check(documents(spark))
    assert simhash_dedup.near_duplicates(documents(spark, [])).count() == 0


def test_tree_finds_what_comparing_all_finds():
    random = np.random.default_rng(3)
    centres = random.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random.integers(0, 64, (3, 2000), dtype=np.uint64)
    values = np.unique(centres[random.integers(0, 40, 2000)] ^ flips[0] ^ flips[1] ^ flips[2])
    query, node = simhash_dedup.BKTree(values).search(values, 2)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    assert len(query) == near.sum() and near[query, node].all()


def test_a_crowded_band_is_cut_into_blocks(spark):
    """All fingerprints share two bands, and shards hold a fraction of them."""
    random = np.random.default_rng(4)
    values = np.unique(random.integers(0, 1 << 14, 700)).astype(np.int64)
    prints = spark.createDataFrame(pd.DataFrame({"node": np.arange(len(values)), "fingerprint": values}))
    edges = simhash_dedup.link_fingerprints(prints, 2, shard_rows=64)
    found = simhash_dedup.connected_components(edges).collect()
    groups = {i: i for i in range(len(values))} | {row.node: row.component for row in found}
    assert groups == plain_groups(dict(enumerate(values.tolist())))


def test_texts_that_share_an_id_are_all_searched(spark):
    """Two fingerprints far apart have the same smallest id, and each has a near one of its own."""
    values = [0, (1 << 62) - 1]
    prints = spark.createDataFrame([(1, values[0]), (1, values[1]), (2, values[0] ^ 1), (3, values[1] ^ 1)],
                                   "node long, fingerprint long")
    edges = simhash_dedup.link_fingerprints(prints, 2).collect()
    assert {(row.node, row.lower) for row in edges} == {(2, 1), (3, 1)}
    near = prints.where("node = 1").selectExpr("node", "fingerprint ^ (node + 1) AS fingerprint").union(prints)
    assert all(row.node > row.lower for row in simhash_dedup.link_fingerprints(near, 2).collect())
