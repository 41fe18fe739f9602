import numpy as np
from datasets import sf
from marketlens.llm import quality
from odd_rows import DOCS, by_id, documents


def test_held_out_ranking(spark):
    labels = {row.doc_id: row.quality for row in spark.read.parquet(sf("sf0.1") + "/labels.parquet").collect()}
    found = by_id(quality.document_quality(spark, sf("sf0.1")))
    held_out = [i for i in labels if found[i]["held_out"]]
    good = np.array([found[i]["score"] for i in held_out if labels[i] == 1])
    bad = np.array([found[i]["score"] for i in held_out if labels[i] == 0])
    assert (good[:, None] > bad[None, :]).mean() > 0.97
    right = np.mean([found[i]["predicted"] == labels[i] for i in held_out])
    assert right > 0.95
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in found.values())


def test_odd_rows(spark):
    good = [row[1] for row in DOCS if row[1] and len(row[1]) > 100]
    bad = ["BUY!!! NOW!!! " * 20, "$$$ %%% ### " * 30, "win win win win " * 25]  # made up
    model = quality.fit(good + bad, [True] * len(good) + [False] * len(bad))
    found = by_id(quality.score(documents(spark), model))
    assert len(found) == len(DOCS)
    assert found[4]["score"] == found[5]["score"]
    assert all(0 <= row["score"] <= 1 for row in found.values())
    assert quality.score(documents(spark, []), model).count() == 0
