"""Quality rules on repetition: how much of a text lies in copies of itself.

Every word gets a 64-bit hash, and a rolling hash over these names each window
of n words, so windows found more than once fall out of one sort per length.
The rules look at the share of a text's characters inside such windows and
inside repeated lines.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cardiolens.llm.textblocks import (
    SpanHashes,
    TextBlock,
    is_space,
    map_texts,
    mix,
    repeats,
    span_hashes,
    sums,
    text_blocks,
    word_spans,
)
from cardiolens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_WORDS_PCT = 50
#: Largest share of characters in second and later copies of windows of so many words.
MAX_DUPLICATE_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_DUPLICATE_LINE_SHARE = 0.20


def _owner_keys(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Keys that are equal only for equal hashes of the same text."""
    return mix(hashes) + mix(owner)


def _covered(first: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Words inside any window of `size` words that starts at one of `first`."""
    edges = np.bincount(first, minlength=n_words + 1) - np.bincount(first + size, minlength=n_words + 1)
    return np.cumsum(edges[:n_words]) > 0


def _measure(block: TextBlock, window_sizes: tuple[int, ...]) -> dict[str, np.ndarray]:
    n, codes = len(block), block.codes
    starts, ends = word_spans(codes)
    owner, lengths = block.owner(starts), ends - starts
    out = {"n_words": np.bincount(owner, minlength=n), "word_chars": sums(lengths, owner, n)}

    symbols = np.flatnonzero(np.isin(codes, np.frombuffer(SYMBOLS.encode("utf-32-le"), np.uint32)))
    out["n_symbols"] = np.bincount(block.owner(symbols), minlength=n)

    breaks = np.flatnonzero(codes == 10)
    line_starts = np.concatenate([[0], breaks[:-1] + 1])
    words_before = np.concatenate([np.zeros(1, np.int32), np.cumsum(~is_space(codes), dtype=np.int32)])
    worded = words_before[breaks] > words_before[line_starts]
    line_starts, line_ends = line_starts[worded], breaks[worded]
    line_owner = block.owner(line_starts)
    copy, _ = repeats(_owner_keys(span_hashes(codes, line_starts, line_ends), line_owner))
    out["n_dup_lines"] = np.bincount(line_owner[copy], minlength=n)
    out["dup_line_chars"] = sums((words_before[line_ends] - words_before[line_starts])[copy], line_owner[copy], n)

    words = SpanHashes(span_hashes(codes, starts, ends))
    for size in sorted({3, *window_sizes}):
        first = np.arange(max(0, len(starts) - size + 1))
        first = first[owner[first] == owner[first + size - 1]]
        later, shared = repeats(_owner_keys(words.of(first, first + size), owner[first]))
        if size == 3:
            inside = _covered(first[shared], size, len(starts))
            out["n_repeat_words"] = np.bincount(owner[inside], minlength=n)
        if size in window_sizes:
            inside = _covered(first[later], size, len(starts))
            out[f"dup_chars_{size}"] = sums(lengths[inside], owner[inside], n)
    return out


def repetition_rules(docs: DataFrame, max_duplicate_share: Mapping[int, float] = MAX_DUPLICATE_SHARE,
                     max_line_share: float = MAX_DUPLICATE_LINE_SHARE, min_words: int = MIN_WORDS,
                     max_repeat_words_pct: int = MAX_REPEAT_WORDS_PCT,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Judge every document by its repetition.

    Returns the id, the counts (words, their characters, symbols, repeated
    lines, words in repeated three-word windows, characters in repeated lines
    and in repeated windows of each length), `base_failed` for texts that are
    too short or mostly made of repeated windows, and `kept`, which also asks
    that no share of duplicated characters exceeds its limit.

    A null or empty text has no words: all counts are 0, `base_failed` is
    true and `kept` false. Rows are judged one by one, so repeated rows get
    equal results; a null id stays null. A very long text takes about 30 bytes
    of a task's memory for each of its characters.
    """
    sizes = tuple(sorted(max_duplicate_share))

    def compute(texts: list) -> dict[str, np.ndarray]:
        parts = [_measure(block, sizes) for block in text_blocks(texts)]
        out = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else dict.fromkeys(counts, [])
        if parts:
            out["base_failed"] = (out["n_words"] < min_words) | (
                100 * out["n_repeat_words"] > max_repeat_words_pct * out["n_words"])
            most = out["word_chars"]
            repetitive = out["dup_line_chars"] > max_line_share * most
            for size, share in max_duplicate_share.items():
                repetitive |= out[f"dup_chars_{size}"] > share * most
            out["kept"] = ~out["base_failed"] & ~repetitive
        return out

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
              "dup_line_chars", *(f"dup_chars_{size}" for size in sizes)]
    columns = ", ".join(f"{c} {'boolean' if c in ('base_failed', 'kept') else 'bigint'}" for c in counts)
    return map_texts(docs, columns, compute, id_col, text_col)


def documents_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """The repetition rules over the whole documents table."""
    return repetition_rules(read_table(spark, folder, "documents"))
