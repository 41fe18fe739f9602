"""Fingerprints of documents by spot signatures: short chains of content words that follow common words.

Common words are spread evenly over running text, and seldom stand in menus, tables and ads. So the
chains after them sample what a text says. A fingerprint is the set of a text's chains, and two texts
are as alike as their sets overlap (Jaccard).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset("""
    a an and are as at be by for from in is it of on that the this to was with
    das dem den der des die ein eine er ist mit nicht und von zu
    au dans des du en est et il la le les par pour que qui sur un une
    con de del el en es la las los no para por que se un una y
""".split())
CHAIN_WORDS = 3
#: After this many content words without an anchor every word is one: in lists, tables and other languages.
LONGEST_GAP = 12
_WORD = re.compile(r"\w+")
_ROWS_AT_ONCE = 256
_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                       ("near_next", pa.float64())])


def signatures(text: str | None) -> frozenset[int]:
    """The hashed chains of a text, each made of an anchor and the content words after it.

    The start of the text is an anchor, too, so every text has a signature; null is like an empty text.
    A text without letters or digits is split at its blanks.
    """
    text = (text or "").lower()
    content, spots, last = [], [("", 0)], 0
    for word in _WORD.findall(text) or text.split():
        if word in ANCHORS:
            last = len(content)
            spots.append((word, last))
        else:
            if len(content) - last >= LONGEST_GAP:
                spots.append(("", len(content)))
            content.append(word)
    chains = {" ".join((anchor, *content[at:at + CHAIN_WORDS])) for anchor, at in spots}
    return frozenset(xxhash.xxh64_intdigest(chain.encode("utf-8", "replace")) for chain in chains)


def likeness(a: frozenset[int], b: frozenset[int]) -> float:
    """The Jaccard index of two sets of signatures."""
    common = len(a & b)
    return common / (len(a) + len(b) - common)


def fingerprint(found: frozenset[int]) -> str:
    """All signatures in ascending order, 16 hex digits each."""
    return np.sort(np.fromiter(found, np.uint64, len(found))).astype(">u8").tobytes().hex()


def beside_next(docs: DataFrame) -> DataFrame:
    """Every text, arranged so that the next one in descending doc_id follows it in the same task.

    Returns (range, guest, doc_id, text), sorted within each task. Each range of ids is in one task. What
    follows a range's last row is its ``guest``: a copy of the next range's first row, or of the very first
    after the last range. Rows that share a doc_id are ordered by text, and null ids come last.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    doc_id = F.col("doc_id").cast("long")
    rows = docs.select(doc_id.alias("doc_id"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("place"), "text")
    rows = rows.withColumn("down", -F.col("place").cast("double"))
    cuts = sorted(set(rows.approxQuantile("down", [i / parts for i in range(1, parts)], 1 / (4 * parts)))) or [0.0]
    ranged = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="down", outputCol="range").transform(rows)
    # One row for each range: the id that it starts with.
    starts = ranged.groupBy("range").agg(F.max("place").alias("first")).orderBy("range").collect()
    guests = spark.createDataFrame([(row["first"], before["range"]) for row, before in zip(starts, starts[-1:] + starts[:-1])],
                                   "place long, before double")
    own, guest = (F.struct(F.col(of).alias("range"), F.lit(is_guest).alias("guest"))
                  for of, is_guest in (("range", False), ("before", True)))
    copies = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    return (ranged.join(F.broadcast(guests), "place", "left").select(F.explode(copies).alias("as"), "doc_id", "place", "text")
            .select("as.*", "doc_id", "place", "text").repartition(parts, "range")
            .sortWithinPartitions("range", "guest", F.desc("place"), F.desc("text")).drop("place"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document in descending doc_id.

    In the edited copy, the last third of the text gives way to as much of the start of the next document.
    Returns (doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), a row
    per row of ``docs``. Null and empty texts are alike. A single document is followed by itself.
    """
    def row(doc_id: int | None, text: str, own: frozenset[int], next_text: str, following: frozenset[int]) -> dict:
        cut = len(text) // 3
        edited = text[:len(text) - cut] + next_text[:cut]
        changed = signatures(edited)
        values = (doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), fingerprint(own),
                  fingerprint(changed), likeness(own, changed), likeness(own, following))
        return dict(zip(_COMPARED.names, values))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting, done = None, None, []
        for batch in batches:
            for i in range(batch.num_rows):
                at, guest, doc_id, text = (column[i].as_py() for column in batch.columns)
                found = (text or "", signatures(text))
                if waiting and last == at:
                    done.append(row(*waiting, *found))
                last, waiting = at, None if guest else (doc_id, *found)
                if len(done) == _ROWS_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(done, _COMPARED)
                    done = []
        yield pa.RecordBatch.from_pylist(done, _COMPARED)

    return beside_next(docs).mapInArrow(run, from_arrow_schema(_COMPARED))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and how alike it stays when a third of the text is replaced."""
    return compare_with_next(spark.read.parquet(f"{root}/documents.parquet"))
