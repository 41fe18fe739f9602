"""Language identification by string kernels.

Two texts are as similar as the share of letter n-grams (one to three symbols, the blended
spectrum) that both hold, however often they hold them. The similarity to a few hundred landmark
texts stands in for the full kernel (the Nystrom method), and one ridge regression per language is
fitted on it. The kernel is a product of presence vectors, so landmarks and coefficients fold into
one matrix: scoring a batch of whole texts is a single matrix product.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.sampling import sample_per_label

UNDETERMINED = "und"
#: Symbols of the folded alphabet: 0 for anything but a letter, the last for letters seen too rarely.
SYMBOLS = 64
_OTHER_LETTER = SYMBOLS - 1
_SPACES = (0, SYMBOLS, SYMBOLS + SYMBOLS**2)  # where the codes of each n-gram length begin
_CODES = SYMBOLS + SYMBOLS**2 + SYMBOLS**3
_BATCH = 256
_LETTER = regex.compile(r"\p{L}")


@dataclass
class KernelModel:
    """``weights`` has a row for each n-gram of the landmarks (and one of zeros) per language."""

    languages: list[str]
    symbol_of: np.ndarray
    column_of: np.ndarray
    weights: np.ndarray


def _symbol_table(texts: list[str]) -> np.ndarray:
    """The symbol of each code point below 65,536, from the letters that the texts use most."""
    letters = Counter(c for text in texts for c in text.lower() if c.isalpha() and ord(c) < 65536)
    table = np.array([_OTHER_LETTER * chr(c).isalpha() for c in range(65536)], np.uint8)
    for symbol, (letter, _) in enumerate(letters.most_common(SYMBOLS - 2), start=1):
        table[ord(letter)] = symbol
    return table


def _ngram_codes(text: str, symbol_of: np.ndarray) -> np.ndarray:
    """Codes of all n-grams of the whole text, repeats included; runs of non-letters are one gap."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    symbols = np.where(points < 65536, symbol_of[np.minimum(points, 65535)], _OTHER_LETTER)
    gap = symbols == 0
    symbols = symbols[~(gap & np.concatenate(([False], gap[:-1])))].astype(np.int32)
    pairs = symbols[:-1] * SYMBOLS + symbols[1:]
    triples = pairs[:-1] * SYMBOLS + symbols[2:]
    return np.concatenate((symbols, _SPACES[1] + pairs, _SPACES[2] + triples))


def _presence(texts: list[str], symbol_of: np.ndarray, column_of: np.ndarray, width: int) -> np.ndarray:
    """A row for each text, 1 where it holds the n-gram of the column; the last column stays 0."""
    rows = np.zeros((len(texts), width + 1), np.float32)
    for row, text in zip(rows, texts):
        row[column_of[_ngram_codes(text, symbol_of)]] = 1
    rows[:, width] = 0
    return rows


def _unit(rows: np.ndarray) -> np.ndarray:
    """The lengths that make a text's similarity to itself 1."""
    return np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit(texts: list[str], languages: list[str], landmarks_per_language: int = 64,
        ridge: float = 1e-3) -> KernelModel:
    """Fit the one-versus-rest regressions on labelled texts; the first of each language are landmarks.

    Without texts the model knows no language, and every text is ``und`` to it.
    """
    names = sorted(set(languages))
    symbol_of = _symbol_table(texts)
    if not names:
        return KernelModel([], symbol_of, np.zeros(_CODES, np.int32), np.zeros((1, 0), np.float32))
    chosen = [i for name in names
              for i in [k for k, x in enumerate(languages) if x == name][:landmarks_per_language]]
    seen = np.zeros(_CODES, bool)
    for i in chosen:
        seen[_ngram_codes(texts[i], symbol_of)] = True
    width = int(seen.sum())
    column_of = np.full(_CODES, width, np.int32)
    column_of[seen] = np.arange(width)

    rows = _presence(texts, symbol_of, column_of, width)
    rows /= _unit(rows)
    landmarks = rows[chosen]
    to_landmarks = (rows @ landmarks.T).astype(np.float64)
    among = (landmarks @ landmarks.T).astype(np.float64)
    targets = np.array([[x == name for name in names] for x in languages], np.float64).reshape(-1, len(names))
    system = to_landmarks.T @ to_landmarks + ridge * len(texts) * among
    coefficients = np.linalg.lstsq(system, to_landmarks.T @ targets, rcond=1e-10)[0]
    return KernelModel(names, symbol_of, column_of, (landmarks.T @ coefficients).astype(np.float32))


def score_texts(model: KernelModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The language and the score (0 to 1) of each text."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    known = [text if text and _LETTER.search(text) else None for text in texts]
    rows = _presence([text or "" for text in known], model.symbol_of, model.column_of, len(model.weights) - 1)
    scores = (rows @ model.weights) / _unit(rows)
    best = scores.argmax(axis=1)
    found = np.array([text is not None for text in known])
    top = np.clip(scores[np.arange(len(best)), best], 0, 1) * found
    return [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best, found)], top.astype(np.float64)


def train(labelled: DataFrame, per_language: int = 200, max_chars: int = 20_000) -> KernelModel:
    """Fit on a sample of the labelled rows (doc_id, text, lang).

    The sample is bounded: about ``per_language`` documents of each language, none of over
    ``max_chars`` characters. Only this sample reaches the driver.
    """
    sample = (sample_per_label(labelled, "doc_id", "lang", per_language)
              .where(F.length("text").between(1, max_chars))
              .select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "text", "lang"]))
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(docs: DataFrame, model: KernelModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The language of every whole text: the columns ``keep``, lang_pred and score, one row per row of ``docs``.

    A text that is null or holds no letter is ``und`` with score 0. Letters that the model never
    saw leave all scores at 0, and then the first language by name is given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(*keep, *(["text"] if "text" not in keep else []))
    text = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                part = batch.slice(start, _BATCH)
                languages, scores = score_texts(shared.value, part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)], pa.array(languages, pa.string()), pa.array(scores)],
                    names=[*keep, "lang_pred", "score"])

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[:len(keep)])
    return rows.mapInArrow(score, f"{types}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a fifth of the documents, by checksum, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
