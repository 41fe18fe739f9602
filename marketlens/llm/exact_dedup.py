"""Exact duplicates by chunk recipes.

A text without its white space is cut into chunks where its own content says so: at the first
sentence end after a few hundred characters. Each distinct chunk gets a short identifier, and the
identifiers are checked to be one to one with the chunks' SHA-256 digests. Equal texts then have
equal ordered lists of identifiers, their recipes. Texts are read once and never moved: only
recipes, about a hundredth of the text, are shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: A chunk ends, after 256 characters at the earliest, with a sentence whose successor does not begin with
#: N to Z: about every other one, so that cuts fall alike again soon after an insertion. At most 4,096 characters.
CHUNK = r"(?s).{256,4095}?[.!?。](?=[^N-Zn-z])|.{1,4096}"


def chunk_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, chars, text_sha256, digests) of every row; null counts as the empty text, which has no chunk."""
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    texts = docs.select(F.col("doc_id").cast("long"), F.length(F.coalesce("text", F.lit(""))).alias("chars"),
                        bare.alias("bare"))
    return texts.select("doc_id", "chars", F.sha2("bare", 256).alias("text_sha256"),
                        F.transform(F.regexp_extract_all("bare", F.lit(CHUNK), F.lit(0)),
                                    lambda chunk: F.unhex(F.sha2(chunk, 256))).alias("digests"))


def _identifier(digest: Column, words: int, bits: int) -> Column:
    hashes = [F.xxhash64(F.lit(i), digest) for i in range(words)]
    return F.array(*[h if bits == 64 else F.pmod(h, F.lit(1 << bits)) for h in hashes])


def recipes(digests: DataFrame, bits: int = 64) -> DataFrame:
    """``digests`` with the ordered identifiers of each row's chunks as ``recipe``.

    An identifier is one number of ``bits`` bits; should two chunks of the corpus share it, all
    identifiers get another number, until they are one to one with the digests.
    """
    chunks = digests.select(F.explode("digests").alias("digest")).distinct()
    words = 1
    while not (chunks.groupBy(_identifier(F.col("digest"), words, bits).alias("identifier")).count()
               .where("count > 1").isEmpty()):
        words += 1
    return digests.withColumn("recipe", F.flatten(F.transform("digests", lambda d: _identifier(d, words, bits))))


def exact_duplicates(docs: DataFrame, bits: int = 64) -> DataFrame:
    """Which row of each group of equal texts stays: one row per row of ``docs``.

    Texts are equal when they are identical without white space; null, empty and blank texts are
    one group. The row with the most characters stays, then the one with the smallest doc_id. Returns
    doc_id, keep_id, group_size, kept and text_sha256 (of the text without white space). Rows that
    repeat the doc_id that stays are all marked as kept.
    """
    rows = recipes(materialize(chunk_digests(docs), "chunk-digests"), bits)
    groups = materialize(rows.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.max_by("doc_id", F.struct("chars", -F.col("doc_id"))).alias("keep_id")), "recipe-groups")
    return rows.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
