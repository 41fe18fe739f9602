"""Text quality by compression.

A compressor that starts from a dictionary of good text packs good text tighter than one that
starts from bad text, and the reverse. The difference between both sizes, as a share of the text's
own size, becomes a probability by logistic regression on labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sampling import sample_per_label

#: Long texts are compressed in blocks, so that the dictionary counts alike in all parts of them.
BLOCK = 2048
DICTIONARY_BYTES = 512 * 1024
LEVEL = 3
GOOD_FROM = 0.7


@dataclass
class CompressionModel:
    """Both dictionaries, and the logistic curve over the difference they make."""

    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0


def _dictionary(texts: list[str]) -> bytes:
    """An equal share from the middle of each text, as raw dictionary content."""
    share = DICTIONARY_BYTES // max(1, len(texts))
    parts = []
    for text in texts:
        data = text.encode("utf-8", "replace")
        start = max(0, len(data) - share) // 2
        parts.append(data[start:start + share])
    return b"\n".join(parts)[:DICTIONARY_BYTES] or b" " * 8


class SizeComparer:
    """Compresses whole texts with both dictionaries."""

    def __init__(self, model: CompressionModel):
        self._pack = []
        for content in (model.good, model.bad):
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=LEVEL)
            self._pack.append(zstandard.ZstdCompressor(
                dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False).compress)

    def gain(self, text: str | None) -> float:
        """Bytes that the good dictionary saves over the bad one, per byte of text; 0 for no text."""
        data = (text or "").encode("utf-8", "replace")
        good, bad = (sum(len(pack(data[i:i + BLOCK])) for i in range(0, len(data), BLOCK)) for pack in self._pack)
        return (bad - good) / max(1, len(data))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept by Newton steps on the weighted likelihood."""
    scale = x.std() or 1.0
    design = np.column_stack((x / scale, np.ones(len(x))))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - ridge * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit(texts: list[str], good: list[bool], shares: dict[bool, float] | None = None) -> CompressionModel:
    """Build the dictionaries from three quarters of the texts and the curve from the rest.

    ``shares`` are the classes' shares among all labelled rows, where the sample does not keep them.
    Where a class has no text, every text gets the same score.
    """
    groups = {flag: [text for text, x in zip(texts, good) if x == flag] for flag in (True, False)}
    learn = {flag: [x for i, x in enumerate(group) if i % 4] or group for flag, group in groups.items()}
    curve = {flag: [x for i, x in enumerate(group) if i % 4 == 0] for flag, group in groups.items()}
    model = CompressionModel(_dictionary(learn[True]), _dictionary(learn[False]))
    if not all(groups.values()):
        model.intercept = float(np.log((len(groups[True]) + 1) / (len(groups[False]) + 1)))
        return model
    comparer = SizeComparer(model)
    x, y, weight = [], [], []
    for flag, group in curve.items():
        share = (shares or {}).get(flag, len(groups[flag]) / max(1, len(texts)))
        x += [comparer.gain(text) for text in group]
        y += [float(flag)] * len(group)
        weight += [share * len(texts) / len(group)] * len(group) if group else []
    model.slope, model.intercept = _logistic(np.array(x), np.array(y), np.array(weight))
    return model


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 20_000) -> CompressionModel:
    """Fit on a sample of labelled documents: docs (doc_id, text), labels (doc_id, quality 0 or 1).

    The sample is bounded: about ``per_label`` documents of each label, none of over ``max_chars``
    characters. Only this sample reaches the driver.
    """
    labels = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    shares = {bool(label): float(count) for label, count in labels.groupBy("quality").count().collect()}
    sample = sample_per_label(labels, "doc_id", "quality", per_label)
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .where(F.length("text").between(1, max_chars))
            .toPandas().sort_values(["doc_id", "text", "quality"]))
    total = sum(shares.values())
    return fit(rows["text"].tolist(), [x == 1 for x in rows["quality"]], {k: n / total for k, n in shares.items()})


def score(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """How likely each whole text is good: (doc_id, score), one row per row of ``docs``.

    Null and empty texts save nothing with either dictionary and get the curve's value there.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curve = shared.value
        comparer = SizeComparer(curve)
        for batch in batches:
            gains = np.array([comparer.gain(text.as_py()) for text in batch.column(1)], np.float64)
            odds = np.clip(curve.slope * gains + curve.intercept, -500, 500)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-odds)))],
                                             names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; a quarter of the documents, by checksum, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out), labels.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
