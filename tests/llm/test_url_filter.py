import math

import pytest
from datasets import sf
from marketlens.llm import url_filter
from odd_rows import by_id

#: Made up: URL, host, path and rule.
CASES = [
    ("HTTPS://WWW.Shop.Example.NET/en/7?x=1", "www.shop.example.net", "/en/7", "example.net/en/"),
    ("http://a.example.net/de/", "a.example.net", "/de/", "net/"),
    ("http://net/x", "net", "/x", "net/"), ("http://planet/x", "planet", "/x", None),
    ("http://a.net?q=/en/", "a.net", "", None), ("http://a.net/#/en/", "a.net", "/", "net/"),
    ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/"),
    ("http://badexample.com/de/1", "badexample.com", "/de/1", None),
    ("http://x.org/fr/", "x.org", "/fr/", "org/fr/"), ("http://x.org/FR/", "x.org", "/FR/", None),
    ("a://b://c/d", "b:", "//c/d", None), ("no scheme", "", "", None), ("", "", "", None), (None, "", "", None),
    ("http://ÄB.org/a b\nc?d", "Äb.org", "/a b\nc", None), ("://", "", "", None)]


def test_rules_and_odd_urls(spark):
    pages = spark.createDataFrame([(i, case[0], None) for i, case in enumerate(CASES)],
                                  "page_id long, url string, html string")
    found = by_id(url_filter.judge(pages), "page_id")
    for i, (_, host, path, rule) in enumerate(CASES):
        row = found[i]
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        split = None if rule is None else (rule[:rule.index("/")], rule[rule.index("/"):])
        assert row["verdict"] == (url_filter.RULES[split] if split else row["verdict"])
        assert row["verdict"] in ("allow", "block")
    assert url_filter.judge(pages.limit(0)).count() == 0


def test_words_come_apart(spark):
    """Against trying every way to cut a name; the counts are made up."""
    counts = {"free": 50, "bets": 20, "on": 300, "line": 40, "online": 60, "e": 5}
    total = sum(counts.values())
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    names = ["freebetsonline", "zzzfreeq", "onon", "linebe", "x" * 70]
    found = {row.name: row.words for row in url_filter.split_names(spark.createDataFrame(
        [(name,) for name in names], "name string"), table).collect()}
    assert found.pop("x" * 70) == ["x" * 70] and found["freebetsonline"] == ["free", "bets", "online"]

    def cost(words):
        return sum(math.log(total / counts[w]) if w in counts else math.log(total) + math.log(10) * len(w) for w in words)

    def cuts(name):
        return [[name[:i], *rest] for i in range(1, len(name) + 1) for rest in cuts(name[i:])] if name else [[]]

    for name, words in found.items():
        assert "".join(words) == name and cost(words) == pytest.approx(min(map(cost, cuts(name))))


def test_weights_are_those_of_naive_bayes(spark):
    rows = [(["host:a", "host:b"], True), (["host:a"], False), (["host:c", "host:c"], False), ([], False)]
    prior, weights = url_filter.word_weights(spark.createDataFrame(rows, "tokens array<string>, unwanted boolean"))
    assert prior == pytest.approx(math.log(2 / 4))
    bad, good = {"a": 1, "b": 1, "c": 0}, {"a": 1, "b": 0, "c": 2}
    assert {row.word[-1]: row.weight for row in weights.collect()} == pytest.approx(
        {w: math.log((bad[w] + 1) / 5) - math.log((good[w] + 1) / 6) for w in bad})


def test_hosts_of_toxic_texts_are_blocked(spark):
    """Hosts without any known word are told by what their pages say; texts and labels are made up."""
    insult, plain = "you worthless clown", "tea in the garden"
    labelled = spark.createDataFrame([(i, insult if i % 2 else plain, i % 2) for i in range(60)], "doc_id long, text string, toxic int")
    pages = [(i, f"http://{'rage' if i % 4 == 0 else 'calm'}{'board' if i % 3 else 'club'}.com/{i}",
              f"<p>{insult if i % 4 == 0 else plain}</p>") for i in range(40)]
    pages += [(40, "http://rage-club.com/", None), (41, "http://calm-board.com/", None)]
    found = by_id(url_filter.judge(spark.createDataFrame(pages, "page_id long, url string, html string"), labelled), "page_id")
    assert all((row["verdict"] == "block") == ("rage" in row["host"]) for row in found.values())


def test_unwanted_hosts_are_blocked(spark):
    """Names run together are told by their words; the pages are the table's own."""
    pages = spark.read.parquet(sf("sf0.01") + "/pages.parquet").select("page_id", "url", "html")
    more = spark.createDataFrame([(-1, "http://cheappills.example.com/en/1", None),
                                  (-2, "http://quiet-garden.example.com/en/1", None)], pages.schema)
    found = by_id(url_filter.judge(pages.unionByName(more)), "page_id")
    assert found[-1]["verdict"] == "block" and found[-2]["verdict"] == "allow"
    free = [row for row in found.values() if row["rule"] is None]
    assert all((row["verdict"] == "block") == any(word in row["host"] for word in ("casino", "pills", "bets", "spam", "ads"))
               for row in free)


def test_rare_words_count_in_full(spark, monkeypatch):
    """Words too rare to be sent to every task still block a page; the pages are made up."""
    monkeypatch.setattr(url_filter, "LEAST_SHARE", 0.1)
    urls = ["http://garden.com/tea"] * 40 + ["http://warez.com/keygen"] * 3 + ["http://files.com/keygen", None]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    found = by_id(url_filter.judge(pages), "page_id")
    assert [found[i]["verdict"] for i in range(len(urls))] == ["allow"] * 40 + ["block"] * 4 + ["allow"]


def test_odds_do_not_depend_on_what_is_sent(spark, monkeypatch):
    pages = spark.read.parquet(sf("sf0.001") + "/pages.parquet")
    host, path = url_filter.split_url(pages.url)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"), (pages.page_id % 3 == 0).alias("unwanted"))
    segmented = url_filter.segment(urls, url_filter.word_counts(pages))
    found = []
    for share in (0, 0.01):
        monkeypatch.setattr(url_filter, "LEAST_SHARE", share)
        found.append({i: row["odds"] for i, row in by_id(url_filter.page_odds(segmented), "page_id").items()})
    assert found[0] == pytest.approx(found[1]) and len(found[0]) == pages.count()
