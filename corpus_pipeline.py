"""From raw documents to token ids: language, repeated passages, near-duplicates, mix, encoding.

Every stage takes (spark, docs, root) and returns the documents that go on, with their columns.
The last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import byte_bpe, language_id, line_dedup, simhash_dedup, source_mixing
from marketlens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in which no language can be told: null texts and texts without a letter.

    A corpus without any labelled document stays as it is, since there is nothing to learn from.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    names = [name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)]
    found = language_id.identify(docs.toDF(*names), model, keep=tuple(names))
    return found.where(F.col("lang_pred") != language_id.UNDETERMINED).select(names).toDF(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that earlier documents hold; drop documents of which nothing is left."""
    cut = line_dedup.remove_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[changed[name].alias(name) if name in changed else F.col("doc")[name].alias(name)
                        for name in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, the one with the smallest doc_id.

    Rows are told apart by a number of their own, so a repeated doc_id loses no text and equal rows leave one.
    """
    rows = materialize(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = simhash_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words=3, max_bits=2)
    ids = groups.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    # What stays grows with the corpus, so it is merged with the documents and never broadcast.
    stay = ids.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row").hint("merge")
    return rows.join(stay, "row", "left_semi").select("doc.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and drop documents so that the sources come near their target shares of all words."""
    return source_mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode every text: (doc_id, lang, source, n_tokens, ids, and whether decoding gives the text back)."""
    coded = byte_bpe.encode_and_decode(
        docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")), 256)), byte_bpe.load_ranks(byte_bpe.rank_file()),
        keep=("doc_id", "lang", "source", "digest"))
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                        (F.sha2("decoded", 256) == F.col("digest")).alias("decodes"))


STAGES = [
    ("language", known_language),
    ("passages", without_repeated_passages),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs
