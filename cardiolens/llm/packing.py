"""Packing tokenized documents into training sequences of a fixed length.

The plan is made on the histogram of piece lengths alone. Patterns of up to
three lengths that fill a sequence exactly are enumerated, non-negative least
squares fits how often each one should repeat, and the rounded repeats are
taken from the histogram. What is left goes longest first into the sequence
with the least sufficient room. Each piece then finds its place from its rank
among the pieces of its length, so no task handles more than a share of them.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from cardiolens.llm.pretokens import PretokenIds
from cardiolens.llm.textblocks import map_texts, text_blocks
from cardiolens.operators.materialize import materialized
from cardiolens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_TEXT = 2
#: Pieces of one length are ranked in groups of about this many.
_RANK_GROUP = 50_000

#: The tokenizer returns a large object for each pre-token.
_WORDS_AT_ONCE = 2_000

_held: dict[str, PretokenIds] = {}


def _memory(tokenizer_json: str) -> PretokenIds:
    """The pre-tokens that this Python process has encoded with a tokenizer."""
    if tokenizer_json not in _held:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        _held.clear()
        _held[tokenizer_json] = PretokenIds(lambda words, _: [
            found.ids for i in range(0, len(words), _WORDS_AT_ONCE)
            for found in tokenizer.encode_batch_fast(words[i:i + _WORDS_AT_ONCE], add_special_tokens=False)])
    return _held[tokenizer_json]


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH, end_id: int = END_OF_TEXT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every document with `end_id` after them, cut into pieces of at most `length`.

    Only longer documents are cut, and from their end, so that the first piece
    may be shorter and all others are full. Returns the id, `piece` (from 0),
    `start` (the document's ids before it), `length` and `ids` (little-endian
    unsigned 32-bit numbers). A null or empty text is one piece with `end_id`.
    `tokenizer_json` describes a byte-level BPE tokenizer of the `tokenizers`
    library; strings that look like its special tokens are ordinary text.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # as large as the tokenizer file

    def compute(texts: list) -> dict[str, object]:
        memory = _memory(shipped.value)
        starts: list[int] = []
        pieces: list[bytes] = []
        bounds = [0]
        for block in text_blocks(texts):
            ids, at = memory.encode(block)
            ids = ids.astype("<u4")
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                total = b - a + 1
                own = ids[a:b].tobytes() + end_id.to_bytes(4, "little")
                first = (total - 1) % length + 1
                cuts = [0, *range(first, total + 1, length)]
                starts += cuts[:-1]
                pieces += [own[4 * i:4 * j] for i, j in zip(cuts, cuts[1:])]
                bounds.append(len(starts))
        found = pa.StructArray.from_arrays([pa.array(starts, pa.int64()), pa.array(pieces, pa.binary())], ["start", "ids"])
        return {"pieces": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)}

    cut = map_texts(docs, "pieces array<struct<start: bigint, ids: binary>>", compute, id_col, text_col)
    return (cut.select(id_col, F.posexplode("pieces").alias("piece", "own"))
            .select(id_col, "piece", "own.start", (F.length("own.ids") / 4).cast("bigint").alias("length"), "own.ids"))


def _exact_patterns(length: int) -> np.ndarray:
    """All ways to fill a sequence with two or three pieces, as rows of three lengths; 0 for no piece."""
    shortest, middle = np.meshgrid(np.arange(length // 3 + 1), np.arange(1, length), indexing="ij")
    longest = length - shortest - middle
    fits = (shortest <= middle) & (middle <= longest)
    return np.column_stack([longest[fits], middle[fits], shortest[fits]])


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats whose pieces come close to `counts`, by accelerated projected gradients."""
    size = len(counts)
    used = np.bincount(patterns.ravel(), minlength=size).astype(float)
    pace = 1 / (3 * max(1.0, used[1:].max()))  # at least the largest eigenvalue of the normal equations
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        made = sum(np.bincount(patterns[:, k], ahead, size) for k in range(3))
        missing = counts - made
        missing[0] = 0
        step = np.maximum(0, ahead + pace * missing[patterns].sum(axis=1))
        momentum, last = (1 + np.sqrt(1 + 4 * momentum**2)) / 2, momentum
        ahead = step + (last - 1) / momentum * (step - repeats)
        repeats = step
    return repeats


@dataclass(frozen=True)
class PackingPlan:
    """Where each piece goes: slot k takes pieces number `first[k]` up to
    `first[k + 1]`, counted over all lengths in ascending order, to sequences
    from `sequence[k]` on, at `offset[k]`."""

    before: np.ndarray  # pieces shorter than each length
    first: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_packing(counts: np.ndarray, length: int = SEQUENCE_LENGTH) -> PackingPlan:
    """Plan sequences for `counts[n]` pieces of each length n up to `length`."""
    left = np.zeros(length + 1, np.int64)
    left[:len(counts)] = counts
    before = np.concatenate([[0], np.cumsum(left)[:-1]])
    chosen: list[tuple[tuple[int, ...], int]] = [((length,), int(left[length]))] if left[length] else []
    left[length] = 0

    patterns = _exact_patterns(length)
    patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
    if len(patterns):
        total = np.floor(np.cumsum(_fit_repeats(patterns, left.astype(float))) + 0.5).astype(np.int64)
        for k in np.flatnonzero(np.diff(total, prepend=0)):  # rounded so that the sum of repeats is kept
            pieces = tuple(int(x) for x in patterns[k] if x)
            times = min(int(total[k] - (total[k - 1] if k else 0)), *(int(left[x]) // pieces.count(x) for x in pieces))
            if times > 0:
                chosen.append((pieces, times))
                for x in pieces:
                    left[x] -= times
    chosen += _best_fit(left, length)

    slots = []
    sequence = 0
    for pieces, times in chosen:
        offset = 0
        for x in pieces:
            slots.append((x, sequence, offset, times))
            offset += x
        sequence += times
    slots.sort()
    table = np.array(slots, np.int64).reshape(-1, 4)
    return PackingPlan(before, np.concatenate([[0], np.cumsum(table[:, 3])])[:-1], table[:, 1], table[:, 2], sequence)


def _best_fit(left: np.ndarray, length: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the sequence with the least sufficient
    room; equal sequences are handled together, so the work follows the number
    of lengths and not of pieces."""
    rooms: list[int] = []  # in ascending order
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    full: list[tuple[tuple[int, ...], int]] = []

    def put(pieces: tuple[int, ...], times: int) -> None:
        room = length - sum(pieces)
        if room == 0:
            full.append((pieces, times))
            return
        if room not in open_:
            insort(rooms, room)
            open_[room] = []
        open_[room].append((pieces, times))

    for x in range(length, 0, -1):
        while left[x] > 0:
            at = bisect_left(rooms, x)
            if at == len(rooms):  # no room anywhere: new sequences, with as many copies as fit in each
                each = min(length // x, int(left[x]))
                times = int(left[x]) // each
                put((x,) * each, times)
                left[x] -= each * times
                continue
            room = rooms[at]
            pieces, times = open_[room].pop()
            if not open_[room]:
                del open_[room]
                rooms.pop(at)
            taken = min(times, int(left[x]))
            if times > taken:
                put(pieces, times - taken)
            left[x] -= taken
            put((*pieces, x), taken)
    return full + [entry for group in open_.values() for entry in group]


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH, id_col: str = "doc_id") -> DataFrame:
    """Give every piece a `sequence_id` and its `offset` there.

    `pieces` has the id, `piece` and `length` (1 to `length`); its other columns
    are kept. It is read several times, so compute it once beforehand. Sequences
    hold at most `length` tokens, without gaps from offset 0. Repeated rows are
    separate pieces. No piece means no row.
    """
    histogram = pieces.groupBy("length").count().collect()  # at most `length` rows
    counts = np.zeros(length + 1, np.int64)
    for row in histogram:
        counts[row["length"]] = row["count"]
    plan = plan_packing(counts, length)

    groups = 64 + int(counts.max()) // _RANK_GROUP
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups)))
    sizes = grouped.groupBy("length", "rank_group").agg(F.count("*").alias("own"))
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "rank_group", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("earlier"))
    ranked = grouped.withColumn("own_rank", F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(id_col, "piece")))
    numbered = (ranked.join(sizes, ["length", "rank_group"])
                .select(*pieces.columns, (F.col("own_rank") - 1 + F.col("earlier")).alias("rank")))

    kept = [f for f in numbered.schema.fields if f.name != "rank"]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    arrow = to_arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            number = plan.before[columns["length"].to_numpy()] + columns.pop("rank").to_numpy()
            slot = np.searchsorted(plan.first, number, side="right") - 1
            placed = [plan.sequence[slot] + number - plan.first[slot], plan.offset[slot]]
            yield pa.RecordBatch.from_arrays(
                [*(column.cast(arrow.field(name).type) for name, column in columns.items()), *map(pa.array, placed)], schema=arrow)

    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences of 1024 tokens.

    Returns for every piece its place in the document and in its sequence, and
    the CRC-32 of its token ids for whoever writes the sequences out. The
    tokenizer file is read from `tokenizer_dir`, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = tokenize_pieces(docs, file.read())
    packed = pack_pieces(materialized(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_packed(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, packed into training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
