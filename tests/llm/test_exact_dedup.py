import hashlib
import random
import re
from collections import defaultdict

import pytest
from datasets import sf
from marketlens.llm import exact_dedup
from odd_rows import by_id, documents


def expected(docs):
    groups = defaultdict(list)
    for row in docs.collect():
        text = row.text or ""
        groups[re.sub(r"[\x20\x09-\x0D]", "", text)].append((-len(text), row.doc_id))
    return {doc: {"doc_id": doc, "keep_id": min(rows)[1], "group_size": len(rows), "kept": doc == min(rows)[1],
                  "text_sha256": hashlib.sha256(bare.encode()).hexdigest()}
            for bare, rows in groups.items() for _, doc in rows}


@pytest.mark.parametrize("bits", [64, 3])
def test_odd_rows(spark, bits):
    """With 3 bits chunks share identifiers at first, so longer ones are drawn."""
    docs = documents(spark)
    assert by_id(exact_dedup.exact_duplicates(docs, bits)) == expected(docs)
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


def test_documents(spark):
    docs = spark.read.parquet(sf("sf0.01") + "/documents.parquet")
    assert by_id(exact_dedup.document_exact_duplicates(spark, sf("sf0.01"))) == expected(docs)


def test_chunks_hold_the_whole_text_and_survive_an_insertion():
    dice = random.Random(9)
    body = "".join("".join(dice.choice("etaoinshr") for _ in range(dice.randrange(20, 90))) + "." for _ in range(900))
    chunks = lambda text: re.findall(exact_dedup.CHUNK, text)
    assert "".join(chunks(body)) == body
    assert len(set(chunks(body)) & set(chunks("Anewbeginning." + body))) > len(chunks(body)) / 2
