import tempfile

from marketlens.llm.byte_bpe import load_ranks, rank_file
from marketlens.llm.token_rollup import TokenRollup, count_tokens, signed_changes
from odd_rows import DOCS, documents

COUNTS = "doc_id long, source string, lang string, tokenizer string, tokens long"


def totals(rollup):
    return {tuple(row)[:3]: tuple(row)[3:] for row in rollup.totals().collect()}


def test_inserts_deletes_revisions_and_repeated_batches(spark):
    first = spark.createDataFrame([(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7)], COUNTS)
    then = spark.createDataFrame([(1, "a", "en", "v1", 12), (3, None, None, "v1", 7), (4, "b", "fr", "v2", 0)], COUNTS)
    rollup = TokenRollup(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/rollup")
    assert rollup.commit("load", signed_changes(first.limit(0), first))
    assert totals(rollup) == {("a", "en", "v1"): (2, 15), (None, None, "v1"): (1, 7)}
    change = signed_changes(first, then)
    assert change.count() == 2
    assert rollup.commit("change", change)
    assert not rollup.commit("change", change)
    want = {("a", "en", "v1"): (1, 12), (None, None, "v1"): (1, 7), ("b", "fr", "v2"): (1, 0)}
    assert totals(rollup) == want
    # A writer that broke off before its commit leaves changes without a commit.
    change.selectExpr("'lost' AS batch", "'0' AS attempt", "*").write.mode("append").parquet(rollup._changes)
    assert totals(rollup) == want
    assert rollup.commit("clear", signed_changes(then, then.limit(0)))
    assert totals(rollup) == {}


def test_counts_of_odd_rows(spark):
    ranks = load_ranks(rank_file())
    counts = {row.doc_id: row.tokens for row in count_tokens(documents(spark), ranks, "v").collect()}
    assert len(counts) == len(DOCS) and counts[4] == counts[5] == 0 and counts[7] > 0
