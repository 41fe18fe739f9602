"""Incremental refresh of the stored feature table as new feed batches arrive.

Per batch:

1. keep the batch's valuation rows not seen before (whole-row comparison) and
   its appearances with an unseen ``appearance_id`` - an anti-join against the
   stored history of earlier batches only, so rerunning a batch yields the
   same rows - and append them under ``batch=<id>/year=<y>``.  Nothing is
   deleted: a rerun appends the same rows again, and every read of the history
   de-duplicates (whole valuation rows, appearance ids) as the feature build
   does anyway;
2. the touched player-years are the keys of those new rows;
3. recompute the feature rows of just those keys from the stored history
   (reads prune to the touched years) and upsert them into the keyed table;
4. record the batch as committed.

Equal valuation rows share a date and so do rows of one appearance, so a batch
is only held against the history of its own years.  Every few batches the keyed
table is compacted into a snapshot.  The stored rows keep the category columns
as text and are encoded on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions import calendar_year
from marketlens.plans.features import (KEY, MEASURES, clean_feature_rows, encode_rows,
                                       player_year_panel_frame)
from marketlens.session import materialize, path_exists
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.keyed_table import KeyedTable

VALUATION_COLUMNS = [f.name for f in SCHEMAS["player_valuations"].fields]
APPEARANCE_COLUMNS = ["appearance_id", "player_id", "date", *MEASURES]
HISTORY = {"valuations": ("player_valuations", VALUATION_COLUMNS), "appearances": ("appearances", APPEARANCE_COLUMNS)}
# The keyed table is compacted after this many batches.
COMPACT_EVERY = 5


class FeatureStore:
    """The stored feature table plus the de-duplicated feed history behind it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.rows = KeyedTable(spark, f"{self.path}/rows", KEY)

    def _history(self, name: str) -> str:
        return f"{self.path}/history/{name}"

    def _commit_marker(self, batch_id: int) -> str:
        return f"{self.path}/commits/batch={int(batch_id)}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self._commit_marker(batch_id))

    def _read_history(self, name: str) -> DataFrame:
        """The stored feed rows with batch and year; empty before the first rows arrive."""
        table, columns = HISTORY[name]
        schema = T.StructType([SCHEMAS[table][c] for c in columns]
                              + [T.StructField(c, T.IntegerType()) for c in ("batch", "year")])
        if not path_exists(self.spark, self._history(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._history(name))

    def _append_new(self, name: str, rows: DataFrame, key: list[str], batch_id: int) -> None:
        """Store the rows of a batch that no earlier batch brought."""
        rows = rows.select(*HISTORY[name][1])
        years = [r["year"] for r in rows.select(calendar_year("date").alias("year")).distinct().collect()]
        rows = rows.dropDuplicates(key).withColumn("year", calendar_year("date"))
        seen = self._read_history(name).where((F.col("batch") < batch_id) & F.col("year").isin(years)).select(*key)
        new = rows.join(seen, [rows[c].eqNullSafe(seen[c]) for c in key], "left_anti")
        (new.withColumn("batch", F.lit(int(batch_id))).write.mode("append")
         .partitionBy("batch", "year").parquet(self._history(name)))

    def apply_batch(self, batch_id: int, players: DataFrame, clubs: DataFrame,
                    valuations: DataFrame, appearances: DataFrame) -> None:
        """Fold one batch of new feed rows into the stored table (idempotent per batch); either feed may be empty."""
        self._append_new("valuations", valuations, VALUATION_COLUMNS, batch_id)
        self._append_new("appearances", appearances, ["appearance_id"], batch_id)
        history = {name: self._read_history(name).where(F.col("batch") <= batch_id) for name in HISTORY}
        new = [rows.where(F.col("batch") == batch_id).select(*KEY) for rows in history.values()]
        # Stored, as the keys are needed several times below.
        touched = materialize(new[0].unionByName(new[1]).distinct(), "touched-keys")
        years = [r["year"] for r in touched.select("year").distinct().collect()]
        vals, apps = (rows.where(F.col("year").isin(years)).join(touched, KEY, "left_semi").drop("batch", "year")
                      for rows in history.values())
        self.rows.upsert(clean_feature_rows(player_year_panel_frame(players, clubs, vals, apps)), batch_id)
        if not self.committed(batch_id):
            if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
                self.rows.compact(batch_id)
            self.spark.createDataFrame([(int(batch_id),)], "batch int").write.mode("ignore").parquet(
                self._commit_marker(batch_id))

    def current_rows(self) -> DataFrame:
        """The stored pre-encoding feature rows (latest version of each player-year)."""
        return self.rows.read()

    def feature_table(self) -> DataFrame:
        """The stored table with its indicator columns."""
        return encode_rows(self.current_rows())
