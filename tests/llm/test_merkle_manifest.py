from hashlib import sha256
from zlib import crc32

import pytest
from datasets import sf
from marketlens.llm import merkle_manifest
from odd_rows import documents


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root of a list of digests, and each one's siblings by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 3
            paths[i].append(("".join(nodes[start:place]), "".join(nodes[place + 1:start + 3])))
        nodes = [H(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [place // 3 for place in at]
    return nodes[0], paths


def plain_manifest(rows):
    """doc_id: (leaf, subroot, root, siblings, root folded from the copy)."""
    trees = {}
    for row in sorted(rows, key=lambda r: r.doc_id):
        trees.setdefault(row.source, []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: plain_tree([plain_leaf(r, r.text) for r in trees[s]]) for s in names}
    root, upper = plain_tree([built[s][0] for s in names])
    want = {}
    for s, top in zip(names, upper):
        for row, path in zip(trees[s], built[s][1]):
            copied = row.text.replace("\n", "") if row.text and crc32(str(row.doc_id).encode()) % 2 == 0 else row.text
            node = plain_leaf(row, copied)
            for before, after in path + top:
                node = H(before, node, after)
            want[row.doc_id] = (plain_leaf(row, row.text), built[s][0], root,
                                H(*[before + after for before, after in path + top]), node)
    return want


def check(docs, found):
    want = plain_manifest(docs.select(*merkle_manifest.FIELDS).collect())
    rows = found.collect()
    assert len(rows) == len(want)
    for row in rows:
        assert (row.leaf, row.subroot, row.root, row.proof_sha256, row.folded_root) == want[row.doc_id]
        assert row.verified == (row.folded_root == row.root)
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    docs = spark.read.parquet(sf(folder) + "/documents.parquet")
    rows = check(docs, merkle_manifest.document_manifest(spark, sf(folder)))
    assert {row.verified for row in rows} == {True, False}


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, "b": 1}, {"a": 81, "b": 82, "c": 244, None: 4}, {"a": 7000}])
def test_tree_sizes(spark, tmp_path, sizes):
    """Trees that end below, at and above a stored level; the texts are made up."""
    rows = [(s, i) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i * 3 - 50, s, None, i, f"a\n{i}") for i, (s, _) in enumerate(rows)],
                                 "doc_id long, source string, lang string, n_chars long, text string")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    check(docs, merkle_manifest.document_manifest(spark, str(tmp_path)))


def test_odd_rows(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/some/documents.parquet")
    check(documents(spark), merkle_manifest.document_manifest(spark, f"{tmp_path}/some"))
    documents(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert merkle_manifest.document_manifest(spark, f"{tmp_path}/none").count() == 0


def test_repeated_and_missing_ids(spark):
    """Every row has a proof of its own that leads to the root; the leaves are made up."""
    leaves = spark.createDataFrame([("s", 1, H(str(i // 2))) for i in range(10)] + [(None, None, H("x"))] * 2,
                                   "source string, doc_id long, leaf string")
    rows = merkle_manifest.prove_rows(leaves)
    assert rows.where(merkle_manifest.folded_root(rows.leaf, rows.proof) == rows.root).count() == 12
