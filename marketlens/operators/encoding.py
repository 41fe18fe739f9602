"""One-hot encoding with a vocabulary that is declared or learned, and kept with the model.

Learning is one small aggregation: the distinct non-null levels of each
category column.  Encoding is a narrow projection of ``when`` expressions,
so it stays inside whole-stage code generation and needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.ordering import numbered

VOCABULARY_SCHEMA = T.StructType([
    T.StructField("column", T.StringType(), False),
    T.StructField("level", T.StringType(), False),
    T.StructField("level_index", T.IntegerType(), False),
    T.StructField("feature", T.StringType(), False),
])


@dataclass
class CategoryVocabulary:
    """Levels per category column, each sorted by code point, in column order."""

    levels: dict[str, list[str]] = field(default_factory=dict)

    def features(self) -> list[str]:
        """Indicator column names, column by column, levels in sorted order."""
        return [f"{c}_{lvl}" for c, lvls in self.levels.items() for lvl in lvls]

    def rows(self) -> list[tuple[str, str, int, str]]:
        return [(c, lvl, i, f"{c}_{lvl}") for c, lvls in self.levels.items()
                for i, lvl in enumerate(lvls)]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows(), VOCABULARY_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryVocabulary:
        rows = spark.read.parquet(path).orderBy("column", "level_index").collect()
        order: list[str] = []
        levels: dict[str, list[str]] = {}
        for r in rows:
            if r["column"] not in levels:
                order.append(r["column"])
                levels[r["column"]] = []
            levels[r["column"]].append(r["level"])
        return cls(levels)

    def transform(self, df: DataFrame, drop_source: bool = True) -> DataFrame:
        """Replace each category column by its 0/1 indicators (int).

        A value equal to a level exactly (case and blanks matter) sets that
        indicator; null or an unseen value sets none.
        """
        indicators = [F.when(F.col(c) == F.lit(lvl), F.lit(1)).otherwise(F.lit(0)).alias(f"{c}_{lvl}")
                      for c, lvls in self.levels.items() for lvl in lvls]
        keep = [c for c in df.columns if not (drop_source and c in self.levels)]
        return df.select(*keep, *indicators)


def found_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct (column, level) pairs of ``columns``; null never forms a level."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level"))
        for c in columns])).alias("e")).select("e.*").where(F.col("level").isNotNull()).distinct()


def ranked_levels(df: DataFrame, columns: list[str]) -> DataFrame:
    """The levels of ``columns`` as rows of a stored vocabulary, numbered on the executors.

    For columns of any number of levels, such as players' agents.
    """
    return numbered(found_levels(df, columns), "column", ["level"], "category-levels").select(
        "column", "level", F.col("position").cast("int").alias("level_index"),
        F.concat("column", F.lit("_"), "level").alias("feature"))


def fit_vocabulary(df: DataFrame, columns: list[str]) -> CategoryVocabulary:
    """Learn the distinct non-null levels of ``columns``.

    Every level becomes a column when rows are encoded, so this is for columns of few levels.
    """
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for row in found_levels(df, columns).collect():
        levels[row["column"]].append(row["level"])
    return CategoryVocabulary({c: sorted(found) for c, found in levels.items()})
