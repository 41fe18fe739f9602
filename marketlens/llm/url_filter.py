"""URL filter: explicit rules first, then a classifier over the words of host and path.

Host names run words together. A unigram model of all words on the pages splits them by the Viterbi
algorithm, and multinomial naive Bayes weighs the words found. It learns from the pages themselves: a
page is unwanted if its text has words that mark toxic documents, or if its host has a known word. What other words such hosts have in common then counts against hosts without either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sampling import sample_per_label
from marketlens.session import materialize

#: (host, path) and verdict. A rule holds for its host and all subdomains where the path starts alike.
RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow",
         ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}
#: Words in host names that mark a page as unwanted when the classifier learns.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "lottery", "malware", "phishing",
                  "pills", "poker", "porn", "slots", "spam", "viagra", "warez", "xxx")
#: The weights of words that make up at least this share of all are sent to every task: at most a million can.
#: Those of all others are joined, so the share changes no result.
LEAST_SHARE = 1e-6
#: A label of a host name is no longer than this. Longer runs of letters are no names and stay whole.
LONGEST_LABEL = 63
#: Labelled documents that toxic words are learned from, for each label, and what makes a word toxic.
TEXTS_PER_LABEL = 3000
TOXIC_SHARE = 10
TOXIC_TIMES = 20
_WORDS = r"\p{L}+"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty where it is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _matching_rule(rules: dict[tuple[str, str], str], values: dict[tuple[str, str], str]) -> Column:
    """The value of the longest rule that fits host and path, else null."""
    fits = lambda host, path: (((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                               & F.col("path").startswith(path))
    longest_first = sorted(rules, key=lambda rule: -len("".join(rule)))
    return F.coalesce(*[F.when(fits(*rule), F.lit(values[rule])) for rule in longest_first], F.lit(None).cast("string"))


def _frequent(words: DataFrame) -> DataFrame:
    """``words`` (word, n, ...) that make up at least LEAST_SHARE of all, which bounds their number."""
    total = words.agg(F.sum("n")).first()[0] or 0
    return words.where(F.col("n") >= LEAST_SHARE * total)


def page_words(html: Column) -> Column:
    """The words of a page's text in lower case."""
    return F.regexp_extract_all(F.lower(F.regexp_replace(F.coalesce(html, F.lit("")), "<[^>]*>", " ")), F.lit(_WORDS), F.lit(0))


def word_counts(pages: DataFrame) -> DataFrame:
    """(word, n): how often each word stands in the pages' text, or next to a hyphen in their URLs.

    Other parts of host names may be several words run together and don't count.
    """
    beside_hyphen = F.regexp_extract_all(F.lower(F.coalesce("url", F.lit(""))), F.lit(r"(?<=-)\p{L}+|\p{L}+(?=-)"), F.lit(0))
    return materialize(pages.select(F.explode(F.concat(page_words(F.col("html")), beside_hyphen)).alias("word"))
                       .groupBy("word").agg(F.count("*").alias("n")), "url-words")


def split_name(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most likely words of a unigram model that give ``name`` when run together.

    ``counts`` has every part of the name that is a word. An unknown word costs as one occurrence, and
    a tenth of the chance for every letter more.
    """
    best, start = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = []
        for begin in range(end):
            n = counts.get(name[begin:end])
            cost = math.log(total / n) if n else math.log(total) + math.log(10) * (end - begin)
            options.append((best[begin] + cost, begin))
        cost, begin = min(options)
        best.append(cost)
        start.append(begin)
    words, end = [], len(name)
    while end:
        words.append(name[start[end]:end])
        end = start[end]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``names`` (name, distinct) with their ``words``.

    Every part of a name is looked up among all words by a join, so the model may be of any size.
    """
    total = max(1, counts.agg(F.sum("n")).first()[0] or 0)
    ends = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(ends, lambda end: F.transform(
        F.sequence(F.lit(1), end), lambda begin: F.substring(F.col("name"), begin, end - begin + 1))))
    short = names.where(F.length("name").between(1, LONGEST_LABEL))
    found = (short.select("name", F.explode(F.array_distinct(parts)).alias("word")).join(counts, "word")
             .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("found")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [split_name(name, {part["word"]: part["n"] for part in parts or ()}, total) if len(name) <= LONGEST_LABEL
                     else [name] for name, parts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.list_(pa.string()))], names=["name", "words"])

    return names.join(found, "name", "left").select("name", "found").mapInArrow(run, "name string, words array<string>")


def segment(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` (host, path, ...) with the words of host and path as ``tokens``, told apart by a prefix.

    Only host names are split into words. A number counts as one word, whatever it is.
    """
    pieces = lambda text: F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+|\p{N}+"), F.lit(0)),
                                      lambda piece: F.when(piece.rlike(r"^\p{N}"), "0").otherwise(piece))
    hosts = urls.select("host").distinct().select("host", F.posexplode(pieces(F.col("host"))).alias("at", "name"))
    hosts = materialize(hosts, "url-names")
    split = materialize(split_names(hosts.select("name").distinct(), counts), "url-split")
    words = (hosts.join(split, "name").groupBy("host").agg(F.sort_array(F.collect_list(F.struct("at", "words"))).alias("parts"))
             .select("host", F.flatten("parts.words").alias("words")))
    tagged = lambda words, part: F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))
    return urls.join(words, "host", "left").withColumn("tokens", F.concat(
        tagged(F.coalesce("words", F.array().cast("array<string>")), "host"), tagged(pieces(F.lower("path")), "path"))).drop("words")


def toxic_words(labelled: DataFrame) -> list[str]:
    """The words that mark toxic texts among ``labelled`` (doc_id, text, toxic).

    At least one in TOXIC_SHARE toxic texts has such a word, and it is TOXIC_TIMES as common there as in
    others. A bounded sample is enough to find them, and the share bounds their number.
    """
    sample = sample_per_label(labelled.where("toxic IN (0, 1)"), "doc_id", "toxic", TEXTS_PER_LABEL)
    texts = materialize(sample.select(F.array_distinct(page_words(F.col("text"))).alias("words"), "toxic"), "url-texts")
    toxic, clean = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum(1 - F.col("toxic")), F.lit(0))).first()
    counts = texts.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    return [row["word"] for row in counts.where(
        (F.col("bad") * TOXIC_SHARE >= toxic) & ((F.col("bad") + 1) * (clean + 1) >= TOXIC_TIMES * (F.col("good") + 1) * (toxic + 1))
    ).collect()]


def word_weights(segmented: DataFrame) -> tuple[float, DataFrame]:
    """Naive Bayes: the log-odds of an unwanted page, and what each word adds to them: (word, n, weight)."""
    pages = segmented.select("tokens", F.col("unwanted").cast("long").alias("marked"))
    n, bad = pages.agg(F.count("*"), F.coalesce(F.sum("marked"), F.lit(0))).first()
    counts = materialize(pages.select(F.explode("tokens").alias("word"), "marked").groupBy("word")
                         .agg(F.count("*").alias("n"), F.sum("marked").alias("bad")), "url-tokens")
    of_bad, of_good = counts.agg(F.coalesce(F.sum(F.col("bad") + 1), F.lit(0)),
                                 F.coalesce(F.sum(F.col("n") - F.col("bad") + 1), F.lit(0))).first()
    weight = F.log((F.col("bad") + 1) / F.lit(of_bad)) - F.log((F.col("n") - F.col("bad") + 1) / F.lit(of_good))
    return math.log((bad + 1) / (n - bad + 1)), counts.select("word", "n", weight.alias("weight"))


def page_odds(segmented: DataFrame) -> DataFrame:
    """The log-odds that each page is unwanted: (page_id, host, path, odds).

    ``segmented`` has page_id, host, path, tokens and unwanted. The weights of frequent words are sent to
    every task. Those of all others grow with the pages, so they are joined to the URLs that hold them.
    """
    prior, weights = word_weights(segmented)
    segmented = segmented.select("page_id", "host", "path", "tokens")
    sent = {row["word"]: row["weight"] for row in _frequent(weights).collect()}
    shared = segmented.sparkSession.sparkContext.broadcast(sent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = shared.value
        for batch in batches:
            tokens = batch.column(3).to_pylist()
            odds = [prior + sum(weight.get(word, 0.0) for word in words) for words in tokens]
            rare = [[word for word in words if word not in weight] for words in tokens]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(odds, pa.float64()), pa.array(rare, pa.list_(pa.string()))],
                names=["page_id", "host", "path", "odds", "rare"])

    scored = segmented.mapInArrow(run, "page_id long, host string, path string, odds double, rare array<string>")
    if weights.count() == len(sent):
        return scored.drop("rare")
    scored = materialize(scored, "url-odds")
    open_pages = scored.where(F.size("rare") > 0)
    # Equal URLs have equal words, so each is looked up once.
    added = (open_pages.dropDuplicates(["host", "path"]).select("host", "path", F.explode("rare").alias("word"))
             .join(weights.hint("merge"), "word").groupBy("host", "path").agg(F.sum("weight").alias("added")))
    return scored.where(F.size("rare") == 0).drop("rare").unionByName(
        open_pages.join(added.hint("merge"), ["host", "path"])
        .select("page_id", "host", "path", (F.col("odds") + F.col("added")).alias("odds")))


def judge(pages: DataFrame, labelled: DataFrame | None = None, rules: dict[tuple[str, str], str] = RULES,
          known: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """The verdict on every page's URL: (page_id, host, path, rule, verdict), one row per row of ``pages``.

    ``pages`` has page_id, url and html. The longest rule that fits decides; ``rule`` names it. Without one,
    the page is blocked if its words make an unwanted page likelier than not. Pages are marked for learning
    by the ``known`` words in their hosts and by their texts, if there are ``labelled`` ones (doc_id, text,
    toxic). A URL that is null or not absolute has no words and is allowed unless unwanted pages are the
    majority. Repeated rows are judged alike.
    """
    host, path = split_url(F.col("url"))
    insults = [] if labelled is None else toxic_words(labelled)
    toxic = F.arrays_overlap(page_words(F.col("html")), F.array(*map(F.lit, insults))) if insults else F.lit(False)
    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), host.alias("host"), path.alias("path"),
                        toxic.alias("toxic"))
    named = F.arrays_overlap("tokens", F.array(*[F.lit(f"host:{word}") for word in known]))
    segmented = materialize(segment(urls, word_counts(pages)).withColumn("unwanted", F.col("toxic") | named), "url-segments")
    return page_odds(segmented).select(
        "page_id", "host", "path", _matching_rule(rules, {rule: "".join(rule) for rule in rules}).alias("rule"),
        F.coalesce(_matching_rule(rules, rules), F.when(F.col("odds") > 0, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the URL of every page; toxic texts are known from the labelled documents."""
    labelled = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").join(
        spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic"), "doc_id")
    return judge(spark.read.parquet(f"{root}/pages.parquet"), labelled)
