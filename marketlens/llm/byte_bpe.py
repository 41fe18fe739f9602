"""Byte-level BPE encoding and decoding with a public rank file.

Distinct words are encoded together. Words of similar length form a padded matrix of token ids.
In every round each row merges its leftmost pair of the lowest rank; ranks come from a hash table
over pairs, rows close up behind the merge, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The pattern that the public rank files are made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_NONE = np.int32(2**31 - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONGEST_ROW = 256
_CELLS = 1 << 19
_CACHED_WORDS = 150_000
_BYTES_AT_ONCE = 1 << 20


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of the merged token."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(8, int(4 * len(left)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._keys = np.full(1 << bits, -1, np.int64)
        self._values = np.full(1 << bits, _NONE, np.int32)
        key = (left.astype(np.int64) << 32) | right
        slot = self._slot(key)
        while len(key):
            free = self._keys[slot] == -1
            self._keys[slot[free]] = key[free]  # of several keys for one slot, the last stays
            placed = self._keys[slot] == key
            self._values[slot[placed]] = merged[placed]
            key, merged, slot = key[~placed], merged[~placed], (slot[~placed] + 1) % len(self._keys)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * _MULTIPLIER) >> self._shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair; a number above all ids where there is none or one side is padding (-1)."""
        key = (left.astype(np.int64) << 32) | right
        slot = self._slot(key)
        found = self._keys[slot]
        merged = np.where(found == key, self._values[slot], _NONE)
        open_ = np.flatnonzero((found != key) & (found != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % len(self._keys)
            found = self._keys[slot[open_]]
            hit = found == key[open_]
            merged[open_[hit]] = self._values[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return np.where((left < 0) | (right < 0), _NONE, merged)


class BytePairCoder:
    """Encodes words of bytes and decodes ids; holds the ranks as ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        pairs = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                 for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.merge = PairTable(*np.array(pairs, np.int64).reshape(-1, 3).T)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._lengths = np.array([len(token) for token in tokens])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all words: (order, lengths, ids), where the word ``order[k]`` has the next ``lengths[k]`` ids.

        A word that is itself a token is that token.
        """
        whole = [(i, rank) for i, rank in enumerate(map(self.ranks.get, words)) if rank is not None]
        ids = np.array(whole, np.int32).reshape(-1, 2)
        done = [(ids[:, 0], np.ones(len(ids), np.int32), ids[:, 1])]
        sizes = np.fromiter(map(len, words), np.int32, len(words))
        sizes[ids[:, 0]] = 0
        for i in np.flatnonzero(sizes > _LONGEST_ROW):
            merged = self._merge_long(words[i])
            done.append((np.array([i]), np.array([len(merged)]), merged))
        width_of = (sizes + 3) // 4 * 4
        for width in np.unique(width_of[(sizes > 0) & (sizes <= _LONGEST_ROW)]):
            members = np.flatnonzero(width_of == width)
            for start in range(0, len(members), _CELLS // width):
                part = members[start:start + _CELLS // width]
                for row, lengths, merged in self._merge_rows([words[i] for i in part], sizes[part], width):
                    done.append((part[row], lengths, merged))
        return tuple(np.concatenate(column).astype(np.int32) for column in zip(*done))

    def _merge_rows(self, words: list[bytes], lengths: np.ndarray, width: int):
        """Merge words of up to ``width`` bytes, one pair in every row each round; yields rows as they finish."""
        ids = np.full((len(words), width), -1, np.int32)
        ids[np.arange(width) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.merge(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(words), width - 1)
        row = np.arange(len(words))
        while len(row):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(row)), at]
            live = best != _NONE
            if not live.all():
                ready = ids[~live]
                yield row[~live], lengths[~live], ready[np.arange(ids.shape[1]) < lengths[~live][:, None]]
                ids, ranks, row, at, best, lengths = (x[live] for x in (ids, ranks, row, at, best, lengths))
            here, lengths = np.arange(len(row)), lengths - 1
            # What stands behind the merged pair moves up by one; the last column becomes padding.
            behind = np.arange(1, ids.shape[1]) > at[:, None]
            ids[:, :-1] = np.where(behind, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            ranks[:, :-1] = np.where(behind[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NONE
            ids[here, at] = best
            ranks[here, at] = self.merge(best, ids[here, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self.merge(ids[inner, at[inner] - 1], best[inner])

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges for one long word: the lowest pair comes from a heap, neighbours from a linked list."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        token = [bytes([b]) for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def pair(i: int) -> tuple[int, int, int, int] | None:
            j = after[i]
            rank = self.ranks.get(token[i] + token[j]) if j < len(ids) else None
            return None if rank is None else (rank, i, ids[i], ids[j])

        heap = [p for i in range(len(ids)) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one side has merged since
            ids[i], ids[j], token[i] = rank, -1, token[i] + token[j]
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(heap, p)
        return np.array([x for x in ids if x >= 0])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of a list of ids."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        inside = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        return self._bytes[np.repeat(self._starts[ids], lengths) + inside].tobytes()


def _splitter(pattern: str) -> Callable[[str], list[str]]:
    """``findall`` of the pattern. Texts of code points below 65,536 take the faster standard engine.

    It knows no Unicode properties, so the classes are written out as ranges.
    """
    general = regex.compile(pattern).findall
    plane = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))

    def ranges(match: re.Match) -> str:
        runs = regex.findall(f"{match[0]}+", plane)
        return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)

    written_out = re.sub(r"(?<!\[)(\\p\{\w\}|\\s|\\S)(?=[+)])", r"[\1]", pattern).replace(r"[\S]", r"[^\s]")
    fast = re.compile(re.sub(r"\\p\{\w\}|\\s", ranges, written_out)).findall
    return lambda text: (fast if len(text.encode("utf-16-le", "replace")) == 2 * len(text) else general)(text)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up; ``new`` gathers them."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class TextEncoder:
    """Encodes whole texts; words seen lately keep their ids, up to a fixed number of them."""

    def __init__(self, coder: BytePairCoder, pattern: str = SPLIT_PATTERN):
        self._coder, self._split = coder, _splitter(pattern)
        self._clear()

    def _clear(self) -> None:
        self._numbers = _Numbers()
        self._ids, self._starts, self._lengths = (np.empty(0, np.int32) for _ in range(3))

    def _learn(self, words: list[str]) -> None:
        order, lengths, ids = self._coder.encode_words([word.encode("utf-8", "replace") for word in words])
        place = np.argsort(order)
        starts = len(self._ids) + np.cumsum(lengths, dtype=np.int32) - lengths
        self._ids, self._starts, self._lengths = map(np.concatenate, (
            (self._ids, ids), (self._starts, starts[place]), (self._lengths, lengths[place])))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the number of ids of each text."""
        if len(self._numbers) > _CACHED_WORDS:
            self._clear()
        number_of, numbers = self._numbers.__getitem__, [np.empty(0, np.int32)]
        for text in texts:
            words = self._split(text or "")
            numbers.append(np.fromiter(map(number_of, words), np.int32, len(words)))
        if self._numbers.new:
            self._learn(self._numbers.new)
            self._numbers.new = []
        number = np.concatenate(numbers)
        lengths = self._lengths[number]
        ends = np.cumsum(lengths, dtype=np.int64)
        inside = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[number] - (ends - lengths), lengths)
        upto = np.concatenate(([0], ends))[np.cumsum([len(part) for part in numbers])]
        return self._ids[inside], np.diff(upto)


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _parts(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about a million bytes of text; a longer text is one slice."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // _BYTES_AT_ONCE
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-2)) if len(part) else []
    for a, b in zip(edges, edges[1:]):
        yield batch.slice(a, b - a)


def _encoded(batches: Iterator[pa.RecordBatch], coder: BytePairCoder) -> Iterator[pa.RecordBatch]:
    """The batches with ids in place of their last column, the text."""
    encoder = TextEncoder(coder)
    for batch in batches:
        text = batch.num_columns - 1
        for part in _parts(batch, text):
            ids, counts = encoder.encode(part.column(text).to_pylist())
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(counts))).astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*part.schema.names[:-1], "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], coder: BytePairCoder, at: int) -> Iterator[pa.RecordBatch]:
    """The batches with the bytes of the ids in column ``at`` behind their other columns."""
    for batch in batches:
        texts = [None if ids.values is None else coder.decode(ids.values.to_numpy(zero_copy_only=False))
                 for ids in batch.column(at)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                         names=[*batch.schema.names, "decoded"])


def _types(rows: DataFrame) -> str:
    return "".join(f"`{field.name}` {field.dataType.simpleString()}, " for field in rows.schema.fields)


def encode(docs: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The token ids of every whole text: the columns ``keep`` and ``ids``, one row per row of ``docs``.

    Null and empty texts have no ids. Special tokens' names are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCoder(ranks))
    return docs.select(*keep, F.col("text")).mapInArrow(
        lambda batches: _encoded(batches, shared.value), f"{_types(docs.select(*keep))}ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the bytes that its ``ids`` stand for as ``decoded``; null for null ids."""
    shared = encoded.sparkSession.sparkContext.broadcast(BytePairCoder(ranks))
    at = encoded.columns.index("ids")
    return encoded.mapInArrow(lambda batches: _decoded(batches, shared.value, at), f"{_types(encoded)}decoded binary")


def encode_and_decode(docs: DataFrame, ranks: dict[bytes, int], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What :func:`decode` makes of the result of :func:`encode`, by one Python worker per task instead of two."""
    shared = docs.sparkSession.sparkContext.broadcast(BytePairCoder(ranks))
    at = len(keep)
    return docs.select(*keep, F.col("text")).mapInArrow(
        lambda batches: _decoded(_encoded(batches, shared.value), shared.value, at),
        f"{_types(docs.select(*keep))}ids array<int>, decoded binary")


def rank_file(folder: str | None = None) -> str:
    """The path of the rank file for many languages, in ``folder`` or in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: token count, and digests of the ids and of the decoded bytes."""
    coded = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), load_ranks(rank_file()))
    return coded.select(F.col("doc_id").cast("long"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
