"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words. Where that is more than the source holds, every document is
taken as many whole times as fit. The rest is a sample of fixed size with unequal chances: longer
documents hold more context, so a document's odds of inclusion grow with its length. Its rank is its
random odds divided by these, and documents are taken in rank order until the target is met. The
sample is stored as one cut-off rank per source, so documents are never sorted, and a source of any
size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
#: Ranks are counted in this many bins, then those of the bin with the cut in as many bins again.
_BINS = (1 << 12, 1 << 24)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    The targets share out all words by weight. None is over ``most`` times its source's size; what
    lies above is shared among the others. That is one common level per unit of weight: the highest
    that the sources give, taken in the order in which they reach their limit. The windows here see
    one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("reached_at", F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    full = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("weight", weight.cast("double"))
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("reached_at", F.col("limit") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - full) / open_weight)
            .withColumn("level", F.max("level").over(Window.partitionBy()))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def length_odds(size: Column) -> Column:
    """How a document's odds of inclusion compare with others of its source: the binary digits of its length."""
    return F.length(F.bin(size)).cast("double")


def _odds_level(lengths: Column, rest: Column) -> Column:
    """The level by which all odds of a source are multiplied, so that ``rest`` words are expected to be taken.

    ``lengths`` lists the source's words by ``length_odds``. Found by halving the range of its logarithm.
    """
    def expected(level: Column) -> Column:
        return F.aggregate(lengths, F.lit(0.0), lambda words, some: words + some["words"] * (
            1 - 1 / (1 + level * some["odds"])))

    def half(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        more = expected(F.pow(F.lit(2.0), middle)) < rest
        return F.struct(F.when(more, middle).otherwise(span["low"]).alias("low"),
                        F.when(more, span["high"]).otherwise(middle).alias("high"))

    return F.pow(F.lit(2.0), F.aggregate(F.sequence(F.lit(1), F.lit(50)), F.struct(
        F.lit(-60.0).alias("low"), F.lit(60.0).alias("high")), half)["low"])


def _rank(size: Column, seed: int) -> Column:
    """Pareto rank of a document, mapped from 0..infinity to 0..1; only doc_id and seed are random."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / float(1 << 53)
    odds = chance / (1 - chance) / (F.col("level") * length_odds(size))
    return odds / (1 + odds)


def mixing_plan(sizes: DataFrame, seed: int = 11) -> DataFrame:
    """One row per source: its target, the whole copies of each document, and the last rank taken once more.

    ``sizes`` has doc_id, source and size. A document of the sample is taken while the words before
    it and half its own are below the rest, so the total misses the target by half a document at most.
    ``level`` makes the documents' odds fit the rest.
    """
    by_length = materialize(sizes.groupBy("source", length_odds(F.col("size")).alias("odds")).agg(F.sum("size").alias("size")),
                            "mixing-lengths")
    lengths = by_length.groupBy(F.col("source").alias("of")).agg(
        F.collect_list(F.struct("odds", F.col("size").alias("words"))).alias("lengths"))
    plan = materialize(
        source_targets(by_length).join(lengths, F.col("source").eqNullSafe(F.col("of"))).drop("of")
        .withColumn("whole", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)) + 1e-12))
        .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("level", _odds_level(F.col("lengths"), F.col("rest"))).drop("lengths"), "mixing-targets")
    same = lambda left, right: F.col(f"{left}.source").eqNullSafe(F.col(f"{right}.source"))
    ranked = (sizes.alias("s").join(plan.alias("p"), same("s", "p")).select("s.*", "level", "rest")
              .withColumn("rank", _rank(F.col("size"), seed)).withColumn("before", F.lit(0).cast("long")))
    upwards = Window.partitionBy("source").orderBy("bin")
    part = ranked
    for bins in _BINS:
        edge = materialize(
            part.groupBy("source", "rest", "before", F.floor(F.col("rank") * bins).alias("bin")).agg(F.sum("size").alias("size"))
            .withColumn("upto", F.col("before") + F.sum("size").over(upwards)).where("upto > rest")
            .groupBy("source").agg(F.min(F.struct("bin", (F.col("upto") - F.col("size")).alias("before"))).alias("edge"))
            .select("source", "edge.*"), "mixing-edges")
        part = (ranked.drop("before").alias("r").join(edge.alias("e"), same("r", "e") & (
            F.floor(F.col("r.rank") * bins) == F.col("e.bin"))).select("r.*", "before"))
    within = Window.partitionBy("source").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    last = (part.withColumn("start", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
            .where(F.col("start") + F.col("size") / 2 < F.col("rest"))
            .groupBy("source").agg(F.max(F.struct("rank", "doc_id")).alias("last")))
    below_edge = F.struct((F.col("bin") / F.lit(float(_BINS[-1]))).alias("rank"), F.lit(-(1 << 63)).alias("doc_id"))
    everything = F.struct(F.lit(2.0).alias("rank"), F.lit(0).cast("long").alias("doc_id"))
    cuts = (edge.alias("e").join(last.alias("l"), same("e", "l"), "left")
            .select("e.source", F.coalesce("last", below_edge).alias("last")))
    return materialize(plan.alias("p").join(cuts.alias("c"), same("p", "c"), "left")
                       .select("p.*", F.coalesce("c.last", F.when(F.col("rest") > 0, everything)).alias("last")),
                       "mixing-plan")


def copies(size: Column, seed: int = 11) -> Column:
    """How often the mix takes a document of ``size`` words, on rows that hold doc_id and its source's plan."""
    again = F.struct(_rank(size, seed).alias("rank"), F.col("doc_id").cast("long").alias("doc_id")) <= F.col("last")
    return (F.col("whole") + F.coalesce(again & (F.col("rest") > 0), F.lit(False)).cast("int")).cast("int")


def _words(text: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size in words) of every row; null and blank texts have size 0."""
    return docs.select(F.col("doc_id").cast("long"), "source", _words("text").alias("size"))


def with_copies(rows: DataFrame, plan: DataFrame, size: Column, seed: int = 11) -> DataFrame:
    """``rows`` (with doc_id and source) as struct ``row``, with ``copies`` and the source's plan.

    ``size`` is the number of words, an expression over ``row``.
    """
    joined = rows.select(F.struct("*").alias("row")).join(
        plan.withColumnRenamed("source", "plan_source"), F.col("row.source").eqNullSafe(F.col("plan_source")))
    return joined.withColumn("doc_id", F.col("row.doc_id").cast("long")).withColumn("copies", copies(size, seed))


def mix_documents(docs: DataFrame, seed: int = 11) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, with its own columns.

    Rows without words follow their source's whole copies and rank like any other. Rows that share a
    doc_id share their random number, so equal ones are taken together. Reruns agree.
    """
    plan = mixing_plan(materialize(document_sizes(docs), "mixing-sizes"), seed)
    taken = with_copies(docs, plan, _words("row.text"), seed).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """What the mix takes of every document: (doc_id, size, source_size, target, taken)."""
    sizes = materialize(document_sizes(spark.read.parquet(f"{root}/documents.parquet")), "mixing-sizes")
    return with_copies(sizes, mixing_plan(sizes), F.col("row.size")).select(
        "doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"))
