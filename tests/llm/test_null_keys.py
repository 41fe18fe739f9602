"""Rows without an id, and tables without rows, go through every operator."""

import pytest
from marketlens.llm import (embedding_dedup, exact_dedup, language_id, line_dedup, quality, simhash_dedup, source_mixing,
                            url_filter)
from odd_rows import DOCS, documents


@pytest.mark.parametrize("operator", [
    lambda docs: language_id.identify(docs, language_id.train(docs)), simhash_dedup.near_duplicates,
    exact_dedup.exact_duplicates, line_dedup.remove_repeated_lines,
    lambda docs: source_mixing.with_copies(source_mixing.document_sizes(docs), source_mixing.mixing_plan(
        source_mixing.document_sizes(docs)), source_mixing.F.lit(1)),
    lambda docs: quality.score(docs, quality.train(docs, docs.selectExpr("doc_id", "int(doc_id % 2) AS quality")))])
def test_documents(spark, operator):
    rows = DOCS + [(None, DOCS[0][1], "en", "a"), (None, "One of a kind, this text.", None, None)]
    assert operator(documents(spark, rows)).count() == len(rows)
    assert operator(documents(spark, [])).count() == 0


def test_vectors_and_pages(spark):
    vectors = spark.createDataFrame([(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (3, [1.0, 0.0], 1)],
                                    "vec_id long, embedding array<float>, label int")
    assert sorted((row.n_links, row.component_id) for row in
                  embedding_dedup.near_duplicate_vectors(vectors).where("vec_id = 3").collect()) == [(0, 3)]
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 3
    pages = spark.createDataFrame([(None, "http://a.net/b", None), (None, None, None)],
                                  "page_id long, url string, html string")
    assert url_filter.judge(pages).count() == 2


def test_without_labels():
    assert language_id.score_texts(language_id.fit([], []), ["text", None])[0] == ["und", "und"]
    model = quality.fit(["good text"] * 5, [True] * 5)
    assert model.slope == 0 and model.intercept > 0
