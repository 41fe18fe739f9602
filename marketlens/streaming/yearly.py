"""Structured Streaming jobs: yearly valuation means, yearly appearance totals, scoring.

Late rows are never dropped: no watermark bounds the aggregation state, so a
row that arrives months late still updates its own year.  Repeats are removed
by streaming de-duplication (state keyed by the whole row, or by
``appearance_id``); the aggregation then keeps one running state per
``(player_id, year)``.  The state store is RocksDB when the session uses
:func:`marketlens.session.build_session`, so state larger than memory spills
to local disk and is checkpointed with the query.

Each micro-batch's changed keys are upserted into a :class:`KeyedTable`
inside ``foreachBatch``; batch ids are stable across restarts and a replayed
batch writes equal rows under the same batch id, so a restart after a stop
neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import calendar_year
from marketlens.plans.features import KEY, LABEL, MEASURES
from marketlens.plans.scoring import LinearModel, score
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.keyed_table import KeyedTable


def _source(spark: SparkSession, table: str, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(updates: DataFrame, sink: KeyedTable, checkpoint: str, available_now: bool = True,
         name: str | None = None):
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: sink.upsert(df, batch_id))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def valuation_year_updates(stream: DataFrame) -> DataFrame:
    """Running mean valuation per (player_id, year) over the distinct rows of a stream."""
    distinct = stream.where(F.col("player_id").isNotNull() & F.col("date").isNotNull()).dropDuplicates()
    return distinct.groupBy("player_id", calendar_year("date").alias("year")).agg(
        F.avg(LABEL).alias(LABEL), F.count(LABEL).alias("valuations"))


def run_valuation_year_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                              max_files_per_trigger: int | None = None, available_now: bool = True):
    """Maintain yearly mean valuations from valuation files arriving under ``source``."""
    updates = valuation_year_updates(_source(spark, "player_valuations", source,
                                             max_files_per_trigger))
    return _run(updates, KeyedTable(spark, table, KEY), checkpoint, available_now)


def appearance_year_updates(stream: DataFrame) -> DataFrame:
    """Running yearly games and measure totals per player over distinct appearance ids."""
    cols = ["appearance_id", "player_id", "date", *MEASURES]
    distinct = (stream.select(*cols).where(F.col("player_id").isNotNull() & F.col("date").isNotNull())
                .dropDuplicates(["appearance_id"]))
    return distinct.groupBy("player_id", calendar_year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("games"),
        *[F.coalesce(F.sum(F.col(c).cast("long")), F.lit(0)).alias(c) for c in MEASURES])


def run_appearance_year_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Maintain yearly appearance totals from appearance files arriving under ``source``."""
    updates = appearance_year_updates(_source(spark, "appearances", source, max_files_per_trigger))
    return _run(updates, KeyedTable(spark, table, KEY), checkpoint, available_now)


def run_scoring_stream(spark: SparkSession, model: LinearModel, source: str, table: str,
                       checkpoint: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Score requests arriving under ``source`` with a model fitted once beforehand.

    A request delivered twice in one micro-batch is scored once; across
    batches the keyed table keeps one row per request id (equal features give
    equal predictions), so no per-request state is kept in the stream.
    """
    stream = _source(spark, "new_players", source, max_files_per_trigger)
    sink = KeyedTable(spark, table, ["request_id"])

    def score_batch(df: DataFrame, batch_id: int) -> None:
        sink.upsert(score(df.dropDuplicates(["request_id"]), model), batch_id)

    writer = (stream.writeStream.foreachBatch(score_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_stream_table(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The current contents of a table maintained by one of the streams."""
    return KeyedTable(spark, table, key).read()
