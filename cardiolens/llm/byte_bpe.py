"""Byte-level BPE encoding and decoding with a vocabulary of ranked tokens.

Two tiers find the ids of a pre-token. A minimal perfect hash over the
vocabulary resolves those that are tokens as a whole. The others are split
into bytes, linked as a list, and a heap merges the neighbours whose union has
the lowest rank until no union is a token.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.pretokens import PretokenIds
from cardiolens.llm.textblocks import map_texts, mix, span_hashes, text_blocks
from cardiolens.sources.tables import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_SEEDS = np.arange(1, 65, dtype=np.uint64)


def _slots(keys: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (mix(keys ^ (seeds * np.uint64(0xD6E8FEB86659FD93))) % np.uint64(size)).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """A one-to-one map of n distinct 64-bit keys to 0..n-1.

    Keys fall into buckets. A bucket of several keys has a seed that sends
    each of them to a slot of its own; a bucket with one key names its slot,
    as a negative number.
    """

    displacement: np.ndarray
    size: int

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        size = len(keys)
        displacement = np.zeros(size // 4 + 1, np.int64)
        bucket = _slots(keys, np.uint64(0), len(displacement))
        order = np.argsort(bucket, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if size else []
        taken = np.zeros(size, bool)
        for group in sorted(groups, key=len, reverse=True):
            own = keys[group]
            if len(group) == 1:
                break
            seeds = _SEEDS
            while True:
                tried = np.sort(_slots(own[:, None], seeds[None, :], size), axis=0)
                free = ~taken[tried].any(axis=0) & (np.diff(tried, axis=0) > 0).all(axis=0)
                if free.any():
                    break
                seeds = seeds + np.uint64(len(seeds))
            chosen = int(free.argmax())
            taken[tried[:, chosen]] = True
            displacement[bucket[group[0]]] = int(seeds[chosen])
        single = [group[0] for group in groups if len(group) == 1]
        displacement[bucket[single]] = -1 - np.flatnonzero(~taken)
        return cls(displacement, size)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; a key that is not of the set gets an arbitrary one."""
        moved = self.displacement[_slots(keys, np.uint64(0), len(self.displacement))]
        return np.where(moved < 0, -1 - moved, _slots(keys, np.maximum(moved, 0).astype(np.uint64), max(1, self.size)))


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a pre-token: merge neighbours, lowest rank first, leftmost on ties."""
    size = len(piece)
    after, before = list(range(1, size + 1)), list(range(-1, size))  # by where a part starts: the next part, the one before
    heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i:i + 2])) is not None]
    heapify(heap)
    alive = [True] * size
    while heap:
        _, start, end = heappop(heap)
        middle = after[start]
        if not alive[start] or middle >= size or after[middle] != end:
            continue  # one of the two has been merged since
        alive[middle] = False
        after[start] = end
        if end < size:
            before[end] = start
            if (rank := ranks.get(piece[start:after[end]])) is not None:
                heappush(heap, (rank, start, after[end]))
        if (left := before[start]) >= 0 and (rank := ranks.get(piece[left:end])) is not None:
            heappush(heap, (rank, left, end))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start:after[start]]])
        start = after[start]
    return ids


class BytePairVocabulary:
    """Tokens with their ranks, which are also their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        whole = [(text, rank) for token, rank in ranks.items() if (text := _text(token)) is not None]
        joined, ends = "".join(text for text, _ in whole), np.cumsum([len(text) for text, _ in whole], dtype=np.int64)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], ends[:-1]]) if whole else ends
        keys = span_hashes(codes, starts, ends)
        self._hash = PerfectHash.of(keys)
        self._whole: list[tuple[str, int]] = [("", -1)] * max(1, len(whole))
        for slot, entry in zip(self._hash.slots(keys).tolist(), whole):
            self._whole[slot] = entry

    @classmethod
    def from_file(cls, path: str) -> BytePairVocabulary:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("memory", "tokens")}

    def _encode_words(self, words: list[str], keys: np.ndarray) -> list:
        slots = self._hash.slots(keys).tolist()
        return [(found[1],) if (found := self._whole[slot])[0] == word else merge_bytes(word.encode(), self.ranks)
                for word, slot in zip(words, slots)]

    @cached_property
    def memory(self) -> PretokenIds:
        return PretokenIds(self._encode_words)

    @cached_property
    def tokens(self) -> list[bytes]:
        """Each id's bytes; empty for ids that have no token."""
        found = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            found[rank] = token
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; null for null."""
        token, flat = self.tokens.__getitem__, ids.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy(), dtype=np.int64)
        return pa.array([None if size is None else b"".join(map(token, flat[end - size:end].tolist()))
                         for size, end in zip(ids.value_lengths().to_pylist(), ends.tolist())], pa.binary())


def _text(token: bytes) -> str | None:
    try:
        return token.decode()
    except UnicodeDecodeError:
        return None


_held: dict[int, BytePairVocabulary] = {}


def _shared(vocabulary: BytePairVocabulary) -> BytePairVocabulary:
    """The copy that this Python process keeps from task to task, with the pre-tokens it remembers."""
    key = hash(frozenset(vocabulary.ranks.items()))
    if key not in _held:
        _held.clear()
        _held[key] = vocabulary
    return _held[key]


def encode(docs: DataFrame, vocabulary: BytePairVocabulary, decoded: bool = False, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """The id of every document and its token `ids`; with `decoded`, also the
    bytes that these ids stand for, to check a vocabulary on a corpus. A null or
    empty text has no ids. Strings that look like special tokens are ordinary text."""
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)  # as large as the vocabulary file

    def compute(texts: list) -> dict[str, object]:
        own = _shared(shipped.value)
        flat, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for block in text_blocks(texts):
            ids, bounds = own.memory.encode(block)
            ends.append(bounds[1:] + ends[-1][-1])
            flat.append(ids)
        found = pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(flat), pa.int32()))
        return {"ids": found, "decoded": own.decode(found) if decoded else None}

    return map_texts(docs, "ids array<int>" + ", decoded binary" * decoded, compute, id_col, text_col)


def decode(ids: Column, vocabulary: BytePairVocabulary) -> Column:
    """The bytes that an array of token ids stands for; null for a null array."""
    shipped = SparkSession.getActiveSession().sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def joined(column: pa.Array) -> pa.Array:
        return _shared(shipped.value).decode(column)

    return joined(ids)


def documents_byte_bpe(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of both. The
    vocabulary is read from `tokenizer_dir`, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    vocabulary = BytePairVocabulary.from_file(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = encode(read_table(spark, folder, "documents"), vocabulary, decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
