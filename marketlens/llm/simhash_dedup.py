"""Near-duplicates by SimHash fingerprints, searched with BK-trees.

Fingerprints within a few bits of each other agree on at least one of ``bits + 1`` bands of their
bits. Fingerprints that share a band go to the same shard. A shard is searched with a BK-tree: a
node's children are keyed by their Hamming distance to it, and a search follows only the edges
within the radius of its own distance. Shards hold a bounded number of fingerprints, so a tree and
its searches always fit one task. A band value that very many fingerprints share is cut into
blocks, and every two blocks meet in a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.session import materialize

SEED = 42
SHARD_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16
_SEARCHES_AT_ONCE = 256


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a whole text: each bit is set where over half the shingles' hashes have it.

    Shingles are runs of words with A-Z lower-cased, repeats included. A text of fewer words is one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    digest, counts = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for first in range(0, len(spans), _HASHES_AT_ONCE):
        hashes = b"".join([digest(joined[a:b], SEED) for a, b in spans[first:first + _HASHES_AT_ONCE]])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * counts > len(spans)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


class BKTree:
    """A BK-tree over distinct 64-bit values, built and searched level by level with array operations.

    ``children[node, distance]`` is the child of a node at that distance, or -1.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        self.children = np.full((len(values), 65), -1, np.int32)
        rest = np.arange(1, len(values))
        parent = np.zeros(len(rest), np.int64)
        while len(rest):
            distance = np.bitwise_count(values[rest] ^ values[parent])
            edge = parent * 65 + distance
            _, first, group = np.unique(edge, return_index=True, return_inverse=True)
            node = rest[first]
            self.children[parent[first], distance[first]] = node
            later = np.ones(len(rest), bool)
            later[first] = False
            parent, rest = node[group][later], rest[later]

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``queries``, node) at a distance of ``radius`` or less."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        query, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.values[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            edges = distance[:, None] + np.arange(-radius, radius + 1)
            child = np.where((edges >= 0) & (edges <= 64), self.children[node[:, None], np.clip(edges, 0, 64)], -1)
            at, step = np.nonzero(child >= 0)
            query, node = query[at], child[at, step].astype(np.int64)
        return np.concatenate([q for q, _ in found]), np.concatenate([n for _, n in found])


def smallest_in_group(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions reaches over the links (a, b)."""
    root = np.arange(size)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _link_shard(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Search a shard's tree for every one of its fingerprints; each node hangs on its group's smallest."""
    rows = rows.drop_duplicates("fingerprint").sort_values("node")
    nodes, values = rows["node"].to_numpy(), rows["fingerprint"].to_numpy().view(np.uint64)
    if len(nodes) == 0:
        return pd.DataFrame({"node": nodes, "lower": nodes})
    tree = BKTree(values)
    a, b = [], []
    for start in range(0, len(values), _SEARCHES_AT_ONCE):
        query, node = tree.search(values[start:start + _SEARCHES_AT_ONCE], max_bits)
        a.append(query + start)
        b.append(node)
    root = smallest_in_group(len(nodes), np.concatenate(a), np.concatenate(b))
    moved = nodes[root] != nodes
    return pd.DataFrame({"node": nodes[moved], "lower": nodes[root[moved]]})


def link_fingerprints(prints: DataFrame, max_bits: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Edges that join all fingerprints linked at ``max_bits`` or fewer bits: (node, lower).

    ``prints`` has distinct fingerprints, each with its node, a long. Several may have the same node.
    """
    cuts = [64 * i // (max_bits + 1) for i in range(max_bits + 2)]
    bands = F.array(*[F.struct(
        F.lit(i).alias("band"),
        F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << (high - low)) - 1 if high - low < 64 else -1)
        .alias("value")) for i, (low, high) in enumerate(zip(cuts, cuts[1:]))])
    members = prints.select("node", "fingerprint", F.explode(bands).alias("b")).select("node", "fingerprint", "b.*")
    crowds = materialize(members.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
                         .withColumn("blocks", F.ceil(F.col("n") / shard_rows).cast("int")), "simhash-bands")
    total = crowds.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    cells = (members.join(crowds, ["band", "value"])
             .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("node", "fingerprint", F.pmod(
                 F.xxhash64("band", "value", F.least("own", "other"), F.greatest("own", "other")),
                 F.lit(total // shard_rows + 1)).alias("shard")))
    return cells.groupBy("shard").applyInPandas(lambda rows: _link_shard(rows[["node", "fingerprint"]], max_bits),
                                                "node long, lower long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints link: (doc_id, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the smallest doc_id that can be reached over
    fingerprints at most ``max_bits`` bits apart. Equal fingerprints are one node, so copies cost
    nothing in the search. Null and empty texts have fingerprint 0 and are linked like any other.
    Where a doc_id repeats with different texts, fingerprints with the same smallest doc_id are one group.
    A row without a doc_id links nothing.
    """
    prints = materialize(fingerprints(docs, shingle_words), "simhash-documents")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "simhash-distinct")
    components = connected_components(link_fingerprints(nodes.where("node IS NOT NULL"), max_bits))
    groups = materialize(nodes.join(components, "node", "left")
                         .select("fingerprint", F.coalesce("component", "node").alias("component_id")), "simhash-groups")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=3, max_bits=2)
