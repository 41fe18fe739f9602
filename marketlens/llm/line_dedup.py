"""Removal of passages that repeat across documents, by overlapping windows of three lines.

Every three consecutive lines that are not blank form a window, and so do one or two such lines of
over 50 words in all, since a whole paragraph is often one line. Of windows that occur more than
once anywhere, the first occurrence (smallest doc_id, then first in the text) stays. The lines that
later occurrences cover are merged and removed. White space around a line does not count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import materialize

WINDOW_LINES = 3
#: What surrounds a line without being part of it, so that Windows line ends make no difference.
_BLANKS = " \t\r\x0b\x0c"
#: Fewer lines are a window too when they have more words than this together.
LONG_WORDS = 50


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _bare(line: Column) -> Column:
    """A line without the white space around it."""
    return F.trim(line, F.lit(_BLANKS))


def _filled(lines: Column) -> Column:
    """Positions of the lines that are not blank."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: _bare(lines[i]) != "")


def _row_key(text: Column) -> Column:
    """Tells rows apart that share a doc_id but not the text."""
    return F.xxhash64(text)


def _long_runs(words: Column, size: int) -> Column:
    """Starts of the runs of ``size`` lines, short of the whole text, that have over LONG_WORDS words.

    ``words`` has the number of words of each line.
    """
    return F.filter(F.sequence(F.lit(0), F.size(words) - size), lambda start: (F.size(words) > size) & (
        sum((words[start + i] for i in range(1, size)), words[start]) > LONG_WORDS))


def _windows(text: Column) -> Column:
    """Start, last line and 128-bit hash of every window.

    A text of fewer lines is one window, a blank one has none.
    """
    def hashed(lines: Column, filled: Column) -> Column:
        def of(size: int) -> Callable[[Column], Column]:
            return lambda start: _let(
                F.transform(F.slice(filled, start + 1, F.lit(size)), lambda i: _bare(lines[i])),
                lambda part: F.struct(start.alias("start"), (start + size - 1).alias("end"),
                                      F.xxhash64(part).alias("h1"), F.xxhash64(F.lit(1), part).alias("h2")))
        last = F.greatest(F.size(filled) - WINDOW_LINES, F.lit(0))
        counts = F.transform(filled, lambda i: F.regexp_count(lines[i], F.lit(r"[^\x20\x09-\x0D]+")))
        return (F.when(F.size(filled) > 1, _let(counts, lambda words: F.concat(
                    F.transform(F.sequence(F.lit(0), last), of(WINDOW_LINES)),
                    *[F.transform(_long_runs(words, size), of(size)) for size in range(1, WINDOW_LINES)])))
                .when(F.size(filled) == 1, F.array(of(WINDOW_LINES)(F.lit(0)))))

    return _let(F.split(text, "\n", -1), lambda lines: _let(_filled(lines), lambda filled: hashed(lines, filled)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines to remove: (doc_id, text_key, covered), where covered numbers lines that are not blank."""
    windows = materialize(
        docs.select(F.col("doc_id").cast("long"), _row_key(F.col("text")).alias("text_key"),
                    F.explode(_windows(F.col("text"))).alias("w"))
        .select("doc_id", "text_key", "w.*"), "line-windows")
    repeated = materialize(
        windows.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("h1", "h2", "first"), "repeated-windows")
    later = windows.join(repeated, ["h1", "h2"]).where(F.struct("doc_id", "start") != F.col("first"))
    return later.groupBy("doc_id", "text_key").agg(F.array_distinct(F.flatten(F.collect_list(
        F.sequence("start", "end")))).alias("covered"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``: (doc, text, removed_lines).

    ``doc`` holds the row as it was, with all its columns; ``text`` is what stays. Null stays null,
    and texts that repeat nothing stay as they are. A text that is wholly a later copy becomes empty.
    Rows that share a doc_id are told apart by their texts; where these are equal, too, they are one document.
    """
    # What is covered grows with the corpus, so it is merged with the texts and never broadcast.
    covered = materialize(repeated_lines(docs), "covered-lines").select(
        F.col("doc_id").alias("covered_id"), "text_key", "covered").hint("merge")
    rows = docs.select(F.struct("*").alias("doc"))
    joined = rows.join(covered, (F.col("doc.doc_id") == F.col("covered_id"))
                       & (_row_key(F.col("doc.text")) == F.col("text_key")), "left")

    def kept(lines: Column) -> Column:
        gone = _let(_filled(lines), lambda filled: F.filter(
            F.transform("covered", lambda k: F.get(filled, k)), lambda i: i.isNotNull()))
        stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.struct(F.array_join(F.transform(stay, lambda i: lines[i]), "\n").alias("text"),
                        (F.size(lines) - F.size(stay)).alias("removed"))

    cut = F.when(F.col("covered").isNotNull(), _let(F.split("doc.text", "\n", -1), kept))
    return joined.select("doc", cut.alias("cut")).select(
        "doc", F.coalesce("cut.text", "doc.text").alias("text"),
        F.coalesce("cut.removed", F.lit(0)).alias("removed_lines"))


def document_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold: (doc_id, removed_lines, text)."""
    cut = remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc.doc_id", "removed_lines", "text")
