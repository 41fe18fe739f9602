"""A keyed table kept current by upserts from micro-batches or refresh batches.

Each upsert writes the changed rows to a new folder ``_batch=<id>/_attempt=<n>``;
nothing is ever deleted or rewritten.  A replayed batch writes the same rows
again under a new attempt, so it changes nothing.  Reading takes, per key, the
row of the highest batch (attempts of one batch hold equal rows): a merge on
read that needs one shuffle by key and no rewrite of rows that did not change.
:meth:`compact` writes the merged rows as a snapshot up to a batch; later
reads start from the newest snapshot and only the versions after it, so the
read cost stops growing with the number of batches (older folders stay).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import list_dir

BATCH_COL = "_batch"
ATTEMPT_COL = "_attempt"


class KeyedTable:
    """Rows unique by ``key`` under ``path``, updated batch by batch."""

    def __init__(self, spark: SparkSession, path: str, key: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)

    def _attempt_path(self, batch_id: int) -> str:
        return (f"{self.path}/versions/{BATCH_COL}={int(batch_id)}/"
                f"{ATTEMPT_COL}={uuid.uuid4().hex[:16]}")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Store ``rows`` as the new version of their keys; replaying a batch changes nothing."""
        rows.write.mode("errorifexists").parquet(self._attempt_path(batch_id))

    def _latest_snapshot(self) -> int | None:
        ids = [int(n.split("=", 1)[1]) for n in list_dir(self.spark, f"{self.path}/snapshots")
               if n.startswith(f"{BATCH_COL}=")]
        return max(ids) if ids else None

    def read(self) -> DataFrame:
        """The latest row of every key."""
        versions = self.spark.read.parquet(f"{self.path}/versions")
        snap = self._latest_snapshot()
        if snap is not None:
            base = (self.spark.read.parquet(f"{self.path}/snapshots/{BATCH_COL}={snap}")
                    .withColumn(BATCH_COL, F.lit(snap)).withColumn(ATTEMPT_COL, F.lit("snapshot")))
            versions = versions.where(F.col(BATCH_COL) > snap).unionByName(base)
        w = Window.partitionBy(*self.key).orderBy(F.col(BATCH_COL).desc())
        return (versions.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
                .drop("_rn", BATCH_COL, ATTEMPT_COL))

    def compact(self, upto_batch: int) -> None:
        """Write the merged rows of all batches up to ``upto_batch`` as a snapshot, unless there is one."""
        if self._latest_snapshot() == upto_batch:
            return
        merged = self.read()
        versions = self.spark.read.parquet(f"{self.path}/versions")
        if versions.where(F.col(BATCH_COL) > upto_batch).limit(1).count():
            raise ValueError(f"batches after {upto_batch} exist; compact up to the newest batch")
        merged.write.mode("errorifexists").parquet(
            f"{self.path}/snapshots/{BATCH_COL}={int(upto_batch)}")
