"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. Rotating the vectors of three
neighbouring letters by their place and multiplying them binds them into the
vector of that three-letter sequence; adding up a text's sequences bundles
them into one profile. A language's prototype is the sum of the unit profiles
of sample documents, and a document gets the language whose prototype has the
highest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.textblocks import TextBlock, map_texts, text_blocks
from cardiolens.sources.tables import read_table

DIMENSIONS = 1024
SAMPLE_PER_LANGUAGE = 500
UNDETERMINED = "und"
#: Texts compared together; small blocks have fewer distinct sequences.
_BLOCK_CHARS = 1 << 18
#: Rows of letter vectors; row 0 is the gap between words.
_ROWS = 128


def _letter_rows() -> np.ndarray:
    """For every code point: the row of its letter vector, whatever its case; 0 for other characters."""
    rows = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            rows[code] = 1 + int(_hash_row(ord(char.lower()[0])))
    return rows


def _hash_row(code: int) -> int:
    return (code * 0x9E3779B1 >> 7) % (_ROWS - 1)


class LetterSpace:
    """The random letter vectors, and the binding of three letters into one vector."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        vectors = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (_ROWS, dimensions))
        self._places = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
        self._letters = _letter_rows()
        self._slot = np.zeros(_ROWS**3, np.int32)
        self.dimensions = dimensions

    def profiles(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Unit profile of every text (zero without letters), and how many letters it has."""
        letters = self._letters[block.codes].astype(np.int32)
        counts = np.bincount(block.owner(np.flatnonzero(letters)), minlength=len(block))
        keep = np.concatenate([[True], (letters[1:] > 0) | (letters[:-1] > 0)])  # one gap between words
        owner, letters = np.repeat(np.arange(len(block)), block.ends - block.starts + 1)[keep], letters[keep]
        letters, owner = np.append(letters, 0), np.append(owner, owner[-1])
        before = np.concatenate([[0], letters[:-2]])
        keys = (before * _ROWS + letters[:-1]) * _ROWS + letters[1:]
        keys, owner = keys[letters[:-1] > 0], owner[:-1][letters[:-1] > 0]  # a sequence around each letter
        distinct = np.flatnonzero(np.bincount(keys, minlength=1))
        self._slot[distinct] = np.arange(len(distinct))
        table = np.bincount(owner * max(1, len(distinct)) + self._slot[keys], minlength=len(block) * len(distinct))
        bound = (self._places[0][distinct // _ROWS**2] * self._places[1][distinct // _ROWS % _ROWS]
                 * self._places[2][distinct % _ROWS])
        bundled = table.reshape(len(block), len(distinct)).astype(np.float32) @ bound.astype(np.float32)
        return bundled / np.maximum(np.linalg.norm(bundled, axis=1, keepdims=True), 1e-9), counts


_space: LetterSpace | None = None


def _shared_space() -> LetterSpace:
    """The letter space of this Python process."""
    global _space
    if _space is None:
        _space = LetterSpace()
    return _space


def language_prototypes(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id",
                        text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Unit prototype of every language in `lang_col`, learned from about `sample`
    documents of each, picked by a hash of their id. Rows without a language
    or text are not used.

    The sample bounds what reaches the driver: partial sums of the chosen
    documents, one for each language and task.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy(F.col(lang_col).alias("lang")).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    draw = F.pmod(F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    chosen = labelled.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for block in text_blocks(batch.column(1).to_pylist(), _BLOCK_CHARS):
                unit, _ = _shared_space().profiles(block)
                own = langs[block.first:block.first + len(block)]
                for lang in set(own):
                    total[lang] = total.get(lang, 0) + unit[own == lang].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"lang": pa.array(list(total), pa.string()),
                                          "bundle": pa.array([v.astype(np.float32) for v in total.values()], pa.list_(pa.float32()))})

    sums: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(bundle, "lang string, bundle array<float>").collect():
        sums[row["lang"]] = sums.get(row["lang"], 0) + np.array(row["bundle"], np.float32)
    return {lang: v / norm for lang, v in sorted(sums.items()) if (norm := np.linalg.norm(v)) > 0}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The most similar language of every document.

    Returns the id, `lang_pred` and `score`, the cosine with that language's
    prototype (0 to 1). A text that is null or has no letter is `und` with
    score 0, as is every text when there are no prototypes. Equal cosines go
    to the language whose name sorts first.
    """
    names = [*prototypes, UNDETERMINED]
    matrix = np.stack([*prototypes.values()]).T if prototypes else None

    def compute(texts: list) -> dict[str, object]:
        langs, scores = [], []
        for block in text_blocks(texts, _BLOCK_CHARS):
            unit, letters = _shared_space().profiles(block)
            cosine = unit @ matrix if prototypes else np.zeros((len(block), 1))
            best = np.where((letters > 0) & bool(prototypes), cosine.argmax(axis=1), len(names) - 1)
            langs += [names[i] for i in best]
            scores.append(np.where(best < len(names) - 1, np.clip(cosine.max(axis=1), 0, 1), 0).astype(np.float64))
        return {"lang_pred": langs, "score": np.concatenate(scores) if scores else []}

    return map_texts(docs, "lang_pred string, score double", compute, id_col, text_col)


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`: a stable split of documents. A null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor


def documents_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. One of four parts by id is held out from
    learning, and marked so that accuracy can be measured on it."""
    docs = read_table(spark, folder, "documents")
    prototypes = language_prototypes(docs.where(id_remainder("doc_id", 4) != 2))
    found = identify_language(docs, prototypes)
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
