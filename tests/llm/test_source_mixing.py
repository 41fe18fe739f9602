import re
from collections import defaultdict

import pytest
from datasets import sf
from marketlens.llm import source_mixing
from odd_rows import DOCS, by_id, documents
from pyspark.sql import functions as F


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, cut at the limit, share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-9 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in open_)
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 5, "c": 900, None: 40}, {"a": 0, "b": 0}, {"a": 1, "b": 1, "c": 1000, "d": 30, "": 7},
    {f"s{i}": (i * 37) % 101 for i in range(40)}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {row.source: row.target for row in source_mixing.source_targets(rows).collect()}
    want = plain_targets(sizes)
    assert found.keys() == want.keys()
    assert all((found[s] or 0) == pytest.approx(want[s], abs=1e-6) for s in want)


def test_documents_come_near_their_targets(spark):
    root = sf("sf0.1")
    found = by_id(source_mixing.document_mix(spark, root))
    again = by_id(source_mixing.document_mix(spark, root))
    assert found == again
    texts = {row.doc_id: row for row in spark.read.parquet(root + "/documents.parquet").collect()}
    taken, largest, target = defaultdict(int), defaultdict(int), {}
    for i, row in found.items():
        source = texts[i].source
        assert row["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[i].text or ""))
        assert row["taken"] <= 3 * row["size"] and row["taken"] % max(1, row["size"]) == 0
        taken[source] += row["taken"]
        largest[source] = max(largest[source], row["size"])
        target[source] = row["target"]
    assert all(abs(taken[s] - target[s]) <= largest[s] / 2 + 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(row["size"] for row in found.values()))


def test_odd_rows(spark):
    docs = documents(spark)
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    counts = defaultdict(int)
    for row in mixed.collect():
        counts[row.doc_id] += 1
    assert set(counts) <= {row[0] for row in DOCS} and max(counts.values()) <= 3
    assert source_mixing.mix_documents(documents(spark, [])).count() == 0


def test_longer_documents_are_likelier(spark, monkeypatch):
    """Over many seeds, documents are taken as often as their odds say; the sizes are made up."""
    sizes = [(i, "a" if i < 400 else "b", 3 if i % 2 else 200) for i in range(800)]
    rows = spark.createDataFrame(sizes, "doc_id long, source string, size long").cache()

    def taken(seed):
        plan = source_mixing.mixing_plan(rows, seed)
        found = source_mixing.with_copies(rows, plan, F.col("row.size"), seed)
        return found.select("doc_id", "row.size", F.col("copies") - found.whole, "level", "row.source").collect()

    runs = [taken(seed) for seed in range(6)]
    for source in "ab":
        for size, digits in ((3, 2), (200, 8)):
            some = [row for run in runs for row in run if row.source == source and row["size"] == size]
            odds = some[0].level * digits
            assert sum(row[2] for row in some) / len(some) == pytest.approx(odds / (1 + odds), abs=0.05)
    monkeypatch.setattr(source_mixing, "length_odds", lambda size: F.lit(1.0))
    assert {row.doc_id for row in taken(0) if row[2]} != {row.doc_id for row in runs[0] if row[2]}
