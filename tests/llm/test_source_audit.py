import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from datasets import sf
from marketlens.llm import source_audit
from odd_rows import documents

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_audit(rows, top=200, least=3):
    """Every value computed, then ranked."""
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for row in rows:
        lang, source, text = row.lang or "", row.source or "", (row.text or "").translate(LOWER)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang, source].update(terms)
        held[lang].update(set(terms))
    found = set()
    for lang in held:
        terms = [term for term, n in held[lang].items() if n >= least]
        names = [source for of, source in counts if of == lang]
        whole = sum((counts[lang, source] for source in names), Counter())

        def shares(n):
            total = sum(n[term] for term in terms)
            return [1 + 10 ** 9 * (n[term] + 1) // (total + len(terms)) for term in terms]
        share, of_lang = {source: shares(counts[lang, source]) for source in names}, shares(whole)
        for source in names:
            pairs = [(sum((p - q) ** 2 // q for p, q in zip(share[source], share[other])), other)
                     for other in names if other != source]
            single = [((p - q) ** 2 // q, term) for p, q, term in zip(share[source], of_lang, terms)
                      if p > q and counts[lang, source][term]]
            for part, items, most in (("pair", pairs, None), ("term", single, top)):
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                found |= {(lang, source, part, item, value, i) for i, (value, item) in enumerate(items[:most], 1)}
    return found


def check(docs, found):
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_audit(docs.select("lang", "source", "text").collect())
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents(spark, folder):
    assert check(spark.read.parquet(sf(folder) + "/documents.parquet"), source_audit.document_source_audit(spark, sf(folder)))


def test_odd_rows(spark):
    docs = documents(spark)
    check(docs.unionByName(docs).unionByName(docs), source_audit.audit_sources(docs.unionByName(docs).unionByName(docs)))
    check(docs, source_audit.audit_sources(docs))
    assert source_audit.audit_sources(documents(spark, [])).count() == 0


def test_skyband(spark):
    """Against counting every term's dominators; the counts are made up, with many ties."""
    dice = np.random.default_rng(5)
    terms = [("en", "s", f"w{i:04}", int(n), int(n + more)) for i, (n, more) in enumerate(dice.integers(1, 30, (1500, 2)))]
    rows = spark.createDataFrame(terms, "lang string, source string, term string, n long, lang_n long").repartition(3)
    found = {row.term for row in source_audit.skybands(source_audit.skybands(rows, 5).coalesce(1), 5).collect()}
    ahead = lambda a, b: a is not b and a[3] >= b[3] and a[4] <= b[4] and a[2] < b[2]
    assert found == {b[2] for b in terms if sum(ahead(a, b) for a in terms) < 5}
