"""How the sources of a language differ from each other, and which terms set each one apart.

Every source is a distribution over its language's terms. Sources are compared in pairs by a sum over
all terms, and each is compared with its whole language term by term.

The terms that set a source apart most are found without ranking them all. A term that is more
frequent in the source, rarer in the language and earlier in the alphabet than another is ahead of it
whatever the exact values are: it dominates the other. A term that k others dominate can't be among
the first k. So each task keeps its skyband, the terms that fewer than k others dominate; skybands are
merged by the same rule, and only what is left is ranked by exact values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

#: Terms are runs of letters A-Z, here lower-cased, and of all that is not ASCII; anything else parts them.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
#: A language keeps the terms that this many of its documents hold.
LEAST_DOCUMENTS = 3
#: Shares are whole numbers, counted in parts of this.
PARTS = 10 ** 9
TOP_TERMS = 200
#: How far share p is from share q.
DIFFERENCE = "(p - q) * (p - q) div q"
_BYTES_AT_ONCE = 1 << 22
_TERMS_AT_ONCE = 50_000
_CELLS_AT_ONCE = 1 << 20
_BLOCK = 512


def _counted(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.RecordBatch:
    """The terms of some documents, counted by language and source."""
    groups: dict[tuple[str, str], int] = {}
    group = np.array([groups.setdefault(pair, len(groups)) for pair in zip(lang.to_pylist(), source.to_pylist())])
    _, offsets, data = text.buffers()
    plain = data.to_pybytes().translate(_LETTERS) if data else b""
    terms = pc.ascii_split_whitespace(pa.StringArray.from_buffers(len(text), offsets, pa.py_buffer(plain), offset=text.offset))
    coded = terms.flatten().dictionary_encode()
    size = max(1, len(coded.dictionary))
    document = pc.list_parent_indices(terms).to_numpy().astype(np.int64)
    in_document, n = np.unique(document * size + coded.indices.to_numpy(), return_counts=True)
    found, place = np.unique(group[in_document // size] * size + in_document % size, return_inverse=True)
    of, names = found // size, list(groups)
    return pa.RecordBatch.from_arrays(
        [pa.array([name[i] for name in names], pa.string()).take(pa.array(of)) for i in (0, 1)]
        + [coded.dictionary.take(pa.array(found % size)), pa.array(np.bincount(place, n, len(found)).astype(np.int64)),
           pa.array(np.bincount(place, minlength=len(found)).astype(np.int64))],
        names=["lang", "source", "term", "n", "documents"])


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): how often a source of a language has a term, and in how many documents.

    Only A-Z are lower-cased. Null lang, source and text count as empty. Tasks count their documents in
    parts, so the rows still have to be summed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(), dtype=np.int64) // _BYTES_AT_ONCE
            starts = np.flatnonzero(np.diff(part, prepend=-1)).tolist() + [batch.num_rows]
            for start, end in zip(starts, starts[1:]):
                yield _counted(*batch.slice(start, end - start).columns)

    return docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")]).mapInArrow(
        run, "lang string, source string, term string, n long, documents long").where("term <> ''")


def _share(count: str, total: str, terms: str) -> Column:
    """A term's share of all the terms of a group, each counted once more than it occurs."""
    return F.expr(f"1 + decimal({PARTS}) * CAST({count} + 1 AS DECIMAL(19)) "
                  f"div CAST(greatest({total} + {terms}, 1) AS DECIMAL(19))")


def kept_terms(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """The terms that count, and what the sources hold of them.

    First (lang, source, term, n, lang_n) for the terms in enough documents of their language. Then
    (lang, source, total, lang_total, terms) for every source, with the number of its language's terms.
    """
    # All counts of a term go to one task, which needs no further shuffle to add them up by source and by language.
    of_lang = Window.partitionBy("term", "lang")
    kept = materialize(
        term_counts(docs).repartition("lang", "term").groupBy("lang", "source", "term")
        .agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .withColumn("lang_n", F.sum("n").over(of_lang)).withColumn("documents", F.sum("documents").over(of_lang))
        .where(F.col("documents") >= least_documents).drop("documents"), "audit-terms")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n"))
               .groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count("*").alias("terms")))
    sources = (docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]).distinct()
               .join(totals, ["lang", "source"], "left").join(by_lang, "lang", "left").na.fill(0))
    return kept, materialize(sources, "audit-sources")


def _compare(shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """For some terms of a language, how far each source is from each other one.

    ``shares`` has term, source and p. ``sources`` has every source, and p for terms that it lacks.
    """
    names = sources["source"].to_numpy()
    place = pd.Index(names).get_indexer(shares["source"])
    term, found = pd.factorize(shares["term"])
    order = np.argsort(term, kind="stable")
    term, place, p = term[order], place[order], shares["p"].to_numpy()[order]
    value, step = np.zeros((len(names), len(names)), np.int64), max(1, _CELLS_AT_ONCE // max(1, len(names)))
    for start in range(0, len(found), step):
        part = slice(*np.searchsorted(term, (start, start + step)))
        all_p = np.tile(sources["p"].to_numpy(), (min(step, len(found) - start), 1))
        all_p[term[part] - start, place[part]] = p[part]
        for other in range(len(names)):
            q = all_p[:, other, None]
            value[:, other] += ((all_p - q) ** 2 // q).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pd.DataFrame({"lang": sources["lang"].iloc[0] if len(names) else "", "source": names[one], "item": names[other],
                         "value": value[one, other]})


def source_pairs(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """How far every source is from each other one of its language: (lang, source, item, value).

    The terms of a language are dealt out in parts; each part meets the list of the language's sources.
    """
    parts = F.expr(f"terms div {_TERMS_AT_ONCE} + 1")
    shares = kept.join(sources, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), parts).alias("part"), "source", "term", _share("n", "total", "terms").alias("p"))
    listed = sources.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "source",
                            _share("0", "total", "terms").alias("p"))
    return (shares.groupBy("lang", "part").cogroup(listed.groupBy("lang", "part"))
            .applyInPandas(_compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


class Skyband:
    """The terms of one source that fewer than ``k`` of the terms seen so far dominate.

    Terms come in order: the most frequent in the source first, then the rarest in the language, then
    the earliest. So whatever dominates a term comes before it. Terms are told apart by their first
    eight bytes; those that agree in them do not dominate each other, so a few more may stay.
    """

    def __init__(self, k: int):
        self.k, self.lang_n, self.terms = k, np.empty(0, np.int64), np.empty(0, np.uint64)

    def add(self, lang_n: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Which of the next terms belong to the skyband."""
        kept = [np.empty(0, bool)]
        for start in range(0, len(terms), _BLOCK):
            n, words = lang_n[start:start + _BLOCK], terms[start:start + _BLOCK]
            ahead = np.count_nonzero((self.lang_n <= n[:, None]) & (self.terms < words[:, None]), axis=1)
            ahead += np.count_nonzero(np.tril((n <= n[:, None]) & (words < words[:, None]), -1), axis=1)
            stays = ahead < self.k
            self.lang_n = np.concatenate([self.lang_n, n[stays]])
            self.terms = np.concatenate([self.terms, words[stays]])
            kept.append(stays)
        return np.concatenate(kept)


def skybands(terms: DataFrame, k: int) -> DataFrame:
    """The rows of ``terms`` (lang, source, term, n, lang_n) that fewer than ``k`` others in their partition dominate."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, band = None, Skyband(k)
        for batch in batches:
            groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist()))
            lang_n = batch.column("lang_n").to_numpy(zero_copy_only=False)
            words = np.array(batch.column("term").cast(pa.binary()).to_pylist() + [b"-" * 8], "S8")[:-1].view(">u8")
            starts = [i for i in range(len(groups)) if i == 0 or groups[i] != groups[i - 1]] + [len(groups)]
            stays = [np.empty(0, bool)]
            for start, end in zip(starts, starts[1:]):
                if groups[start] != group:
                    group, band = groups[start], Skyband(k)
                stays.append(band.add(lang_n[start:end], words[start:end].astype(np.uint64)))
            yield batch.filter(pa.array(np.concatenate(stays)))

    columns = ["lang", "source", "term", "n", "lang_n"]
    return (terms.select(*columns).sortWithinPartitions("lang", "source", F.desc("n"), "lang_n", "term")
            .mapInArrow(run, "lang string, source string, term string, n long, lang_n long"))


def distinctive_terms(kept: DataFrame, sources: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """The ``top`` terms that each source has more of than its language: (lang, source, item, value, rank)."""
    def with_shares(terms: DataFrame) -> DataFrame:
        return terms.join(sources, ["lang", "source"]).select(
            *terms.columns, _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))

    merged = skybands(skybands(with_shares(kept).where("p > q"), top).repartition("lang", "source"), top)
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (with_shares(merged).select("lang", "source", F.col("term").alias("item"), F.expr(DIFFERENCE).alias("value"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))


def audit_sources(docs: DataFrame) -> DataFrame:
    """Distances between sources and their distinctive terms: (lang, source, part, item, value, rank).

    ``part`` is 'pair' for the distance to another source of the language, and 'term' for a term that
    the source has more of than its language. ``value`` is (p - q)^2 / q in whole numbers, where p is a
    share in the source and q in what it is compared with; a pair's is summed over all terms. Equal
    values are ranked by ``item`` in the order of its UTF-8 bytes. Repeated rows count every time. An
    empty table gives no row.
    """
    kept, sources = kept_terms(docs)
    nearest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(kept, sources).withColumn("rank", F.row_number().over(nearest))
    return pairs.withColumn("part", F.lit("pair")).unionByName(
        distinctive_terms(kept, sources).withColumn("part", F.lit("term"))
    ).select("lang", "source", "part", "item", "value", "rank")


def document_source_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet"))
