"""Whole texts as numpy arrays, half a million characters at a time.

The operators that look inside texts share these pieces: texts are joined
into blocks of bounded size (a longer text gets a block of its own), every
character becomes a code point, words and lines get 64-bit hashes, and rolling
hashes over these name any window of words in constant time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

BLOCK_CHARS = 1 << 19
PART_BYTES = 1 << 22

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass(frozen=True)
class TextBlock:
    """Consecutive texts joined into one string, each followed by a newline.

    Text `i` covers `codes[starts[i]:ends[i]]`; `first` is the position of the
    block's first text in the sequence it was cut from.
    """

    first: int
    text: str
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each position belongs to."""
        return np.searchsorted(self.starts, positions, side="right") - 1


def text_blocks(texts: Sequence[str | None], block_chars: int = BLOCK_CHARS) -> Iterator[TextBlock]:
    """Cut a sequence of texts into blocks; null counts as empty."""
    held: list[str] = []
    size = first = 0
    for i, text in enumerate(texts):
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > block_chars:
            yield _block(first, held)
            held, size, first = [], 0, i
        held.append(text)
        size += len(text) + 1
    if held:
        yield _block(first, held)


def _block(first: int, texts: list[str]) -> TextBlock:
    joined = "\n".join(texts) + "\n"
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths + 1) - 1
    return TextBlock(first, joined, np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends - lengths, ends)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on all input bits."""
    x = values.astype(_U64)
    x += _U64(0x632BE59BD9B4E019)
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span of code points. Spans are in order and don't overlap.

    Every character is scrambled together with its place in the span before these
    values are added up, so no pattern of letters makes different spans collide.
    Spans are read in pieces, which bounds the memory for very long ones.
    """
    before = np.concatenate([[0], np.cumsum(ends - starts)])
    out, salt = np.zeros(len(starts), _U64), _U64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for at in range(0, int(before[-1]), BLOCK_CHARS):
        upto = min(at + BLOCK_CHARS, int(before[-1]))
        own = slice(np.searchsorted(before, at, "right") - 1, np.searchsorted(before, upto))
        low, high = np.maximum(before[:-1][own], at), np.minimum(before[1:][own], upto)
        place = np.arange(at, upto) - np.repeat(before[:-1][own], high - low)
        values = mix((codes[np.repeat(starts[own], high - low) + place] | (place << 21)).astype(_U64) ^ salt)
        sums = np.concatenate([np.zeros(1, _U64), np.cumsum(values)])
        out[own] += sums[high - at] - sums[low - at]
    return out


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, _U64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 2 * len(cls.up))
            cls.up, cls.down = (np.cumprod(np.concatenate([np.ones(1, _U64), np.full(size - 1, base, _U64)]))
                                for base in (_BASE, _BASE_INVERSE))
        return cls.up[:n], cls.down[:n]


class SpanHashes:
    """Rolling hash of a sequence of scrambled values: any window's 64-bit hash in constant time.

    Meant for windows of up to a few hundred values. Much longer ones that are made
    of two values only can collide, whatever the base; `span_hashes` has no such limit.
    """

    def __init__(self, scrambled: np.ndarray):
        up, self._down = _Powers.upto(len(scrambled) + 1)
        self._sums = np.zeros(len(scrambled) + 1, _U64)
        np.cumsum(scrambled * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]


_code_hashes: np.ndarray | None = None


def code_hashes(codes: np.ndarray) -> np.ndarray:
    """A scrambled 64-bit value for each code point."""
    global _code_hashes
    if _code_hashes is None:
        _code_hashes = mix(np.arange(0x110000))
    return _code_hashes[codes]


def is_space(codes: np.ndarray) -> np.ndarray:
    """Space, tab, line feed, vertical tab, form feed and carriage return."""
    return (codes == 32) | ((codes - np.uint32(9)) < 5)


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs without white space. The last code is white space."""
    inside = np.concatenate([[False], ~is_space(codes)])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """Sum of whole-number values for each of n owners."""
    return np.bincount(owner, weights=values, minlength=n).astype(np.int64)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries equal an earlier entry, and which equal any other entry."""
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys)
        ranked = keys[order]
        runs = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
        sizes = np.diff(np.append(runs, len(keys)))
        shared[order] = np.repeat(sizes > 1, sizes)
        later[:] = shared
        later[np.minimum.reduceat(order, runs)] = False
    return later, shared


def _arrow(values: object, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def _parts(batch: pa.RecordBatch, part_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts in its second column take about `part_bytes` at most."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // part_bytes)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(sizes)]):
        yield batch.slice(start, end - start)


def text_batches(batches: Iterator[pa.RecordBatch], part_bytes: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes of text, which is their second column."""
    return (part for whole in batches for part in _parts(whole, part_bytes))


def map_texts(docs: DataFrame, columns: str, compute: Callable[[list], dict[str, object]],
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, untouched, and the computed columns.

    `compute` gets the texts of a few megabytes of rows (null as None) and returns one
    array or list per name in `columns`, a DDL string. Other columns of
    `docs` are neither read nor returned, so their names can't clash.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fields = StructType.fromDDL(columns)
    schema = StructType([StructField(id_col, source.schema["id"].dataType), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            found = compute(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(arrow.field(0).type), *(_arrow(found[f.name], arrow.field(f.name).type) for f in fields)], schema=arrow)

    return source.mapInArrow(run, schema)
