from hashlib import sha256

from datasets import sf
from marketlens.llm import spot_signatures
from marketlens.llm.spot_signatures import likeness, signatures
from odd_rows import LONG, STORY, by_id, documents
from xxhash import xxh64_intdigest


def test_chains_follow_common_words():
    chains = [" ship left harbour", "the ship left harbour", "the harbour before dawn", "a dawn"]
    assert signatures("The ship left the harbour before a DAWN!") == {xxh64_intdigest(chain) for chain in chains}
    assert signatures(None) == signatures("") == signatures(" \n") != signatures("?!")
    assert len(signatures(" ".join(LONG.split()[:40]))) == 1 + 28


def test_likeness_falls_with_changes():
    one, changed = signatures(STORY), signatures(STORY.replace("gull", "goose"))
    assert likeness(one, one) == 1 and 0.5 < likeness(one, changed) < 1
    assert likeness(one, signatures("The price of tea is a matter for the shop.")) == 0


def check(docs, found):
    """Against walking through all documents in order."""
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda row: -row.doc_id)
    assert len(found) == len(rows)
    for row, after in zip(rows, rows[1:] + rows[:1]):
        text, next_text, got = row.text or "", after.text or "", found[row.doc_id]
        cut = len(text) // 3
        edited = text[:len(text) - cut] + next_text[:cut]
        own = signatures(text)
        assert got == {
            "doc_id": row.doc_id, "n_chars": len(text), "edited_sha256": sha256(edited.encode()).hexdigest(),
            "fingerprint": "".join(f"{s:016x}" for s in sorted(own)),
            "edited_fingerprint": "".join(f"{s:016x}" for s in sorted(signatures(edited))),
            "near_edited": likeness(own, signatures(edited)), "near_next": likeness(own, signatures(next_text))}


def test_documents(spark):
    docs = spark.read.parquet(sf("sf0.01") + "/documents.parquet")
    found = by_id(spot_signatures.document_fingerprints(spark, sf("sf0.01")))
    check(docs, found)
    texts = {row.doc_id: row.text for row in docs.collect()}
    assert len({row["fingerprint"] for row in found.values()}) > 0.99 * len(set(texts.values()))
    # Texts that repeat a few words have hardly any chains, so that much of the edited copy is new.
    varied = [row for row in found.values() if len(row["fingerprint"]) >= 16 * 40]
    assert len(varied) > 0.7 * len(found)
    assert sum(row["near_edited"] > 0.3 > row["near_next"] or row["near_next"] > 0.8 for row in varied) > 0.98 * len(varied)


def test_odd_rows(spark):
    docs = documents(spark)
    check(docs, by_id(spot_signatures.compare_with_next(docs)))
    check(docs.where("doc_id = 1"), by_id(spot_signatures.compare_with_next(docs.where("doc_id = 1"))))
    assert spot_signatures.compare_with_next(documents(spark, [])).count() == 0
    rows = documents(spark, [(None, "x", None, None), (None, None, None, None), (3, "a", "en", "a"), (3, "b", "en", "a")])
    assert spot_signatures.compare_with_next(rows).count() == 4
