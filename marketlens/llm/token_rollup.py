"""Token counts by source, language and tokenizer version, kept current by signed changes.

Totals are never recomputed. A batch of changes adds what inserted documents bring, takes off what
deleted ones held, and does both for revised ones. Each batch is stored once under its own name:
committing it again, after a failure or by a second writer, changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.byte_bpe import encode
from marketlens.session import path_exists

KEY = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens"]


def count_tokens(docs: DataFrame, ranks: dict[bytes, int], tokenizer: str) -> DataFrame:
    """(doc_id, source, lang, tokenizer, tokens) of every row; null and empty texts count 0 tokens."""
    return encode(docs, ranks, keep=("doc_id", "source", "lang")).select(
        F.col("doc_id").cast("long"), "source", "lang", F.lit(tokenizer).alias("tokenizer"),
        F.size("ids").cast("long").alias("tokens"))


def signed_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What leads from one state of the counts to the next: (source, lang, tokenizer, documents, tokens).

    Both sides are as :func:`count_tokens` returns them. Documents that did not change cancel out;
    no document is looked up in the other state. Keys whose totals stay are left out.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select(*KEY, F.lit(sign).cast("long").alias("documents"), (F.col("tokens") * sign).alias("tokens"))

    return _sum(signed(before, -1).unionByName(signed(after, 1))).where("documents <> 0 OR tokens <> 0")


def _sum(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEY).agg(*[F.sum(name).alias(name) for name in MEASURES])


class TokenRollup:
    """Totals under ``path``: changes by batch and attempt, and the attempts that were committed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._changes, self._commits = spark, f"{path}/changes", f"{path}/commits"

    def _committed(self) -> DataFrame:
        """One attempt per batch; attempts of one batch hold the same changes."""
        return self._spark.read.parquet(self._commits).groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the changes to the totals unless the batch is there already; returns whether they were added.

        An attempt counts only once its name is among the commits, so one that broke off leaves no trace
        in the totals.
        """
        if path_exists(self._spark, self._commits) and not self._committed().where(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        names = F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt")
        _sum(changes).select(*names, *KEY, *MEASURES).write.mode("append").parquet(self._changes)
        self._spark.range(1).select(*names).write.mode("append").parquet(self._commits)
        return True

    def totals(self) -> DataFrame:
        """(source, lang, tokenizer, documents, tokens) over all committed batches; emptied keys are left out."""
        rows = self._spark.read.parquet(self._changes).join(self._committed(), ["batch", "attempt"])
        return _sum(rows).where("documents <> 0 OR tokens <> 0")
