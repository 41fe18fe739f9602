import hashlib
import random

import pytest
import regex
import tiktoken
from datasets import sf
from marketlens.llm import byte_bpe
from odd_rows import DOCS, by_id, documents


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(byte_bpe.rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_same_ids_as_the_library(ranks, library):
    dice = random.Random(8)
    texts = ["", None, " \n ", "don't you'll 12,000 <|endoftext|>", "a" * 3000, "ab" * 400, "日本語" * 200, "😀 x 😀",
             "".join(chr(dice.randrange(1, 0xD000)) for _ in range(3000)),
             "".join(dice.choice("aeth") for _ in range(3000)), *["".join(dice.choice("aeth  's\n") for _ in range(60))
                                                               for _ in range(300)]]
    coder = byte_bpe.BytePairCoder(ranks)
    ids, counts = byte_bpe.TextEncoder(coder).encode(texts)
    start = 0
    for text, count in zip(texts, counts):
        own = ids[start:start + count]
        assert own.tolist() == library.encode_ordinary(text or "")
        assert coder.decode(own) == (text or "").encode()
        start += count


def test_fast_splitter_equals_the_pattern():
    plane = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    assert byte_bpe._splitter(byte_bpe.SPLIT_PATTERN)(plane) == regex.findall(byte_bpe.SPLIT_PATTERN, plane)


def test_documents(spark, library):
    found = by_id(byte_bpe.document_tokens(spark, sf("sf0.001")))
    for row in spark.read.parquet(sf("sf0.001") + "/documents.parquet").collect():
        ids = library.encode_ordinary(row.text or "")
        assert found[row.doc_id] == {
            "doc_id": row.doc_id, "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256((row.text or "").encode()).hexdigest()}


def test_odd_rows(spark, ranks):
    coded = byte_bpe.decode(byte_bpe.encode(documents(spark), ranks, keep=("doc_id", "size")), ranks)
    assert coded.columns == ["doc_id", "size", "ids", "decoded"]
    assert {i: row["decoded"].decode() for i, row in by_id(coded).items()} == {row[0]: row[1] or "" for row in DOCS}
    assert by_id(byte_bpe.encode_and_decode(documents(spark), ranks, keep=("doc_id", "size"))) == by_id(coded)
    assert byte_bpe.encode(documents(spark, []), ranks).count() == 0
