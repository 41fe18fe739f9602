"""Rows made up for the tests: nulls, empty, blank and very long texts, ties, copies and clashing column names."""

from pyspark.sql import functions as F

SENTENCES = ["The ship left the harbour before dawn.", "Nobody on the quay had seen the captain.",
             "A grey gull followed the wake for hours.", "Später kam ein Sturm aus dem Norden auf.",
             "Le vent était froid et la mer très haute.", "El puerto quedaba lejos y no había luz."]
STORY = "\n".join(SENTENCES)
LONG = " ".join(f"word{i * 7919 % 10007}" for i in range(30_000))
DOCS = [
    (1, STORY, "en", "a"), (2, STORY, "en", "a"), (3, STORY.replace(" ", "  "), "en", "b"),
    (4, None, None, None), (5, "", "en", ""), (6, " \t\n ", "de", "b"), (7, "Hi", "en", "b"),
    (8, LONG, "en", "b"), (9, LONG + " end", "fr", "c"), (10, "12 34 !?", None, "c"),
    (11, "First line here.\n" + STORY + "\nLast line here.", "en", None), (12, "日本語 のテキスト 😀", None, "c"),
    (13, "Hi", "en", "b"), (14, SENTENCES[0] + "\n\n" + SENTENCES[1], "en", "a"),
]


def documents(spark, rows=DOCS):
    """Columns as in the documents table, and some named like the operators' own."""
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return (docs.withColumn("n_chars", F.length("text").cast("long")).withColumn("size", F.lit("x"))
            .withColumn("fingerprint", F.lit("x")).withColumn("covered", F.lit("x")).withColumn("node", F.lit(1.5)))


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {row[key]: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found
