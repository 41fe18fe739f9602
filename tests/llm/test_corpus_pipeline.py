import corpus_pipeline
from odd_rows import DOCS, STORY, documents


def test_stages_keep_the_columns_and_take_effect(spark):
    docs = documents(spark)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        kept = {row.doc_id: row.text for row in result.collect()}
        if name == "language":
            assert kept.keys() == {row[0] for row in DOCS} - {4, 5, 6, 10}
        if name == "passages":
            assert kept[1] == STORY and 2 not in kept and kept[11] == "First line here.\nLast line here."
        docs = spark.createDataFrame(result.collect(), docs.schema)
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert len(tokens) == docs.count() and all(row.decodes for row in tokens)


def test_empty_table(spark):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, []), "").count() == 0, name


def test_repeated_ids_lose_no_text(spark):
    """Near-duplicates are dropped row by row; the texts are made up."""
    texts = [(1, STORY), (1, "A text that nobody else has."), (2, STORY), (3, "Twice the same row."), (3, "Twice the same row.")]
    docs = documents(spark, [(i, text, "en", "a") for i, text in texts])
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == sorted({texts[0], texts[1], texts[3]})
