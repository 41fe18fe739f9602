import zlib

import numpy as np
from datasets import sf
from marketlens.llm import language_id
from odd_rows import DOCS, SENTENCES, by_id, documents


def test_held_out_accuracy(spark):
    truth = {row.doc_id: row.lang for row in spark.read.parquet(sf("sf0.01") + "/documents.parquet").collect()}
    found = by_id(language_id.document_languages(spark, sf("sf0.01")))
    assert found.keys() == truth.keys()
    held_out = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all(found[i]["held_out"] == (i in set(held_out)) for i in truth)
    assert np.mean([found[i]["lang_pred"] == truth[i] for i in held_out]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in found.values())


def test_folded_weights_equal_the_kernel_expansion():
    texts, languages = SENTENCES, ["en", "en", "en", "de", "fr", "es"]
    model = language_id.fit(texts, languages, ridge=1e-2)
    grams = lambda text: set(language_id._ngram_codes(text, model.symbol_of).tolist())
    known = set().union(*map(grams, texts))
    kernel = lambda a, b: len(grams(a) & grams(b) & known) / np.sqrt(len(grams(a) & known) * len(grams(b)))
    order = [i for name in model.languages for i, x in enumerate(languages) if x == name]
    gram = np.array([[kernel(a, texts[i]) for i in order] for a in texts])
    among = np.array([[kernel(texts[i], texts[j]) for j in order] for i in order])
    targets = np.array([[x == name for name in model.languages] for x in languages], float)
    beta = np.linalg.lstsq(gram.T @ gram + 1e-2 * len(texts) * among, gram.T @ targets, rcond=1e-10)[0]
    new = "The storm came before the harbour was seen."
    want = np.array([kernel(new, texts[i]) for i in order]) @ beta
    names, score = language_id.score_texts(model, [new])
    assert names == [model.languages[want.argmax()]]
    assert abs(score[0] - np.clip(want.max(), 0, 1)) < 1e-4


def test_odd_rows(spark):
    model = language_id.fit(SENTENCES, ["en", "en", "en", "de", "fr", "es"])
    found = by_id(language_id.identify(documents(spark), model))
    assert len(found) == len(DOCS)
    assert {i for i, row in found.items() if row["lang_pred"] == "und"} == {4, 5, 6, 10}
    assert found[4]["score"] == 0 and found[1]["lang_pred"] == found[2]["lang_pred"]
    assert language_id.identify(documents(spark, []), model).count() == 0
