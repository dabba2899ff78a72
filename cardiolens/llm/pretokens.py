"""Byte-level BPE pre-tokens of whole texts, found and looked up in bulk.

A byte-level BPE vocabulary is applied to pre-tokens: a contraction ending, a
run of letters, of digits or of other characters with the space before it, or
white space. Here a block's pre-tokens come from comparing the classes of
neighbouring characters, and each distinct one is encoded once and remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import regex

from cardiolens.llm.textblocks import TextBlock, span_hashes

#: The split pattern that the classes and rules below reproduce.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE, _LETTER, _NUMBER, _OTHER, _END = range(5)
_classes: np.ndarray | None = None


def _code_classes() -> np.ndarray:
    """The class of every code point."""
    global _classes
    if _classes is None:
        _classes = np.full(0x110000, _OTHER, np.uint8)
        text = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
        for kind, pattern in ((_SPACE, r"\p{White_Space}+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
            for found in regex.finditer(pattern, text):
                run = np.arange(*found.span())
                _classes[run + 0x800 * (run >= 0xD800)] = kind
    return _classes


def pretoken_spans(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all pre-tokens of a block, text after text."""
    codes, kinds = block.codes, _code_classes()[block.codes]
    kinds[block.ends] = _END
    starts = np.concatenate([[True], kinds[1:] != kinds[:-1]])
    starts[block.ends] = True
    # The last white space before other characters stands alone; a plain space joins what follows.
    after_space = 1 + np.flatnonzero((kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & (kinds[1:] != _END))
    starts[after_space - 1] = True
    starts[after_space[codes[after_space - 1] == 32]] = False
    quotes = np.flatnonzero((codes[:-1] == 39) & starts[:-1] & (kinds[1:] == _LETTER))
    if len(quotes):
        padded = np.append(codes, np.zeros(3, codes.dtype))
        first, second = padded[quotes + 1], padded[quotes + 2]
        one = np.isin(first, [ord(c) for c in "stmd"])
        two = np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in ("re", "ve", "ll")])
        ending = one | two
        starts[quotes[ending] + 1] = False
        starts[quotes[ending] + np.where(one, 2, 3)[ending]] = True
    at = np.flatnonzero(starts)
    ends = np.append(at[1:], len(codes))
    real = kinds[at] != _END
    return at[real], ends[real]


class PretokenIds:
    """Token ids of pre-tokens, remembered by hash across blocks.

    `encode` gets the distinct pre-tokens not seen before and their hashes,
    and returns the ids of each. Memory is bounded: when more than `limit`
    pre-tokens are held, all are forgotten and encoded anew as they occur.
    """

    def __init__(self, encode: Callable[[list[str], np.ndarray], Sequence[Sequence[int]]], limit: int = 1_000_000):
        self._encode, self._limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self._keys, self._at, self._sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self._ids, self._used = np.zeros(1 << 16, np.int32), 0

    def _learn(self, words: list[str], keys: np.ndarray) -> None:
        """Add new pre-tokens; `keys` are sorted."""
        found = self._encode(words, keys)
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
        if self._used + len(flat) > len(self._ids):
            self._ids = np.concatenate([self._ids[:self._used], np.zeros(self._used + 2 * len(flat), np.int32)])
        self._ids[self._used:self._used + len(flat)] = flat
        place = np.searchsorted(self._keys, keys)
        self._at = np.insert(self._at, place, self._used + np.cumsum(sizes) - sizes)
        self._sizes = np.insert(self._sizes, place, sizes)
        self._keys = np.insert(self._keys, place, keys)
        self._used += len(flat)

    def encode(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, one after another, and where each text's ids begin (and the last ends)."""
        starts, ends = pretoken_spans(block)
        keys = span_hashes(block.codes, starts, ends)
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._keys) > self._limit:
            self._forget()
        place = np.searchsorted(self._keys, distinct)
        new = np.append(self._keys, np.uint64(0))[place] != distinct
        new |= place == len(self._keys)
        if new.any():
            self._learn([block.text[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())], distinct[new])
            place = np.searchsorted(self._keys, distinct)
        at, sizes = self._at[place][inverse], self._sizes[place][inverse]
        before = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        ids = self._ids[np.repeat(at - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, np.append(block.starts, len(block.codes)))]
