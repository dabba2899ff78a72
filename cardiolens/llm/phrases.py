"""Collocations: phrases of several words that occur together far more often than their parts apart.

Phrases are counted by dynamic itemset counting. Documents are dealt to shards that
are scanned in turn, again and again. Single words are counted from the start; a
longer phrase is counted from the scan on at whose start both phrases of one word
less had reached the threshold, for one full cycle of shards. Several lengths are
thus counted in the same scan. It ends when a full cycle has added nothing.

Texts are cut into words and hashed once; scans count 64-bit hashes. Every task sorts the hashes that it
meets and passes them on in ranges, and each range is added up on its own, so Spark moves a few arrays and not a row for
each phrase. Which hashes are frequent so far is kept as a bit map, one per scan and without the longest phrases, and the
maps of this scan and of the one a cycle ago tell whether a phrase is to be counted now. Hashes that share a bit or a
value only add phrases to a last scan, which counts the frequent ones by their text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.stored import PassingTables, stored
from cardiolens.llm.textblocks import TextBlock, mix, span_hashes, text_batches, text_blocks
from cardiolens.sources.tables import read_table

MIN_COUNT = 30
MAX_WORDS = 4
SHARDS = 2
#: A phrase is dropped if a longer one accounts for so many percent of its occurrences.
COVERED_PERCENT = 80
TOP = 2000
#: The map of frequent phrases has about a bit for each word of the texts, within these powers of two: 128 KB to 32 MB.
_MAP_BITS = (20, 28)
#: Hashes are counted in ranges that get a million words each on average, in at least 2 ** 5 of them.
_RANGE_WORDS, _LEAST_RANGE_BITS = 20, 5
#: Hashed words that a task counts at once: half a million.
_STREAM_BYTES = 1 << 22
#: In place of the scan since which phrases are counted: they are frequent already, or the row holds a bit map instead.
_FREQUENT, _MAP = -1, -2
_COUNTS = "range int, since int, part boolean, keys binary, n binary"
#: Phrases that a task names before it passes them on, and the bits of their hashes that tell in which range.
_NAMES_HELD, _NAME_BITS = 500_000, 9
_NAMED = "range int, lang array<string>, phrase array<string>, n array<bigint>"
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PIECE_ENDS = np.array([ord(c) for c in ".,;:!?\n\x0b\x0c\r"], np.uint32)


def _words(block: TextBlock, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends, number of the piece and hash of each word of a block. `salts` keep languages apart."""
    codes = np.where((block.codes - np.uint32(65)) < 26, block.codes + np.uint32(32), block.codes)
    ends_piece = np.isin(codes, _PIECE_ENDS)
    inside = np.concatenate([[False], ~(ends_piece | (codes == 32) | (codes == 9))])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = mix(span_hashes(codes, starts, ends) ^ salts[block.owner(starts)])  # never 0 below: it ends a piece in a stream
    return starts, ends, np.cumsum(ends_piece, dtype=np.int32)[starts], np.maximum(words, np.uint64(1))


def _longer(parts: np.ndarray, words: np.ndarray, length: int, at: np.ndarray) -> np.ndarray:
    """Hashes of the phrases of `length` words that start at the words `at`, from those of one word less."""
    return np.maximum(mix(parts[at] * _STEP + words[at + (length - 1)]), np.uint64(1))


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text as the hashes of its words, with a 0 at the end of each piece."""
    for _, blocks in _blocks(batches):
        for block, salts in blocks:
            starts, _, piece, words = _words(block, salts)
            last = np.append(piece[1:] != piece[:-1], True)[:len(words)]
            before = np.concatenate([[0], np.cumsum(last)])
            stream = np.insert(words, np.flatnonzero(last) + 1, 0)
            first = np.append(np.searchsorted(starts, block.starts), len(words))
            cuts = (first + before[first]).tolist()
            yield pa.RecordBatch.from_pydict({"words": pa.array([stream[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
                                              "size": pa.array(np.diff(cuts), pa.int64())})


def _marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(65 - (8 * len(bits)).bit_length())  # their first bits
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[tuple[TextBlock, np.ndarray]]]]:
    """For every few megabytes of rows: their languages, and the text blocks with the salt of each text."""
    for batch in text_batches(batches):
        langs = batch.column(0).to_pylist()
        salts = {lang: _salt(lang) for lang in set(langs)}
        own = np.array([salts[lang] for lang in langs], np.uint64)
        yield langs, [(block, own[block.first:block.first + len(block)]) for block in text_blocks(batch.column(1).to_pylist())]


def _packed(keys: np.ndarray) -> bytes:
    """Sorted hashes as their differences, first bytes first, then all second bytes and so on: the last ones are 0 and compress well."""
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _by_range(keys: np.ndarray, n: np.ndarray, since: int, part: bool, range_bits: int) -> pa.RecordBatch:
    """Sorted hashes and their numbers, with a row for each range that has any."""
    ranges = (keys >> np.uint64(64 - range_bits)).astype(np.int32)
    first = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]])[:len(keys)])
    cuts = np.append(first, len(keys))
    n = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((cuts * 8).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(n))])
    packed = pa.array([_packed(keys[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())], pa.binary())
    return pa.RecordBatch.from_pydict({"range": ranges[first], "since": np.full(len(first), since, np.int32),
                                       "part": np.full(len(first), part), "keys": packed, "n": n})


def _added_up(counts: DataFrame, min_count: int, oldest: int, range_bits: int, map_bits: int) -> DataFrame:
    """One sum for each hash, without those that are still rare and counted since before the scan `oldest`.

    Every range also gets its share of two bit maps: of the frequent phrases that can be part of longer ones, and of all.
    """
    def add_up(table: pa.Table) -> pa.Table:
        keys = np.concatenate([_unpacked(own) for own in table["keys"].to_pylist()])
        n = np.frombuffer(b"".join(table["n"].to_pylist()), np.int64)
        sizes = pc.binary_length(table["keys"]).to_numpy() // 8
        since, part = (np.repeat(table[c].to_numpy(), sizes) for c in ("since", "part"))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        keys, n = keys[first], np.add.reduceat(n[order], first)
        since, part = np.minimum.reduceat(since[order], first), np.logical_or.reduceat(part[order], first)
        since[n >= min_count] = _FREQUENT
        out = []
        for scan in np.unique(since[(since == _FREQUENT) | (since >= oldest)]).tolist():
            for longer in (True, False):
                own = (since == scan) & (part == longer)
                out.append(_by_range(keys[own], n[own], scan, longer, range_bits))
        place = (keys >> np.uint64(64 - map_bits)).astype(np.int64) & ((1 << (map_bits - range_bits)) - 1)
        for longer, own in ((True, (since == _FREQUENT) & part), (False, since == _FREQUENT)):
            marks = np.zeros(1 << (map_bits - range_bits), bool)
            marks[place[own]] = True
            out.append(pa.RecordBatch.from_pydict({
                "range": table["range"][:1].combine_chunks(), "since": pa.array([_MAP], pa.int32()), "part": [longer],
                "keys": pa.array([np.packbits(marks, bitorder="little").tobytes()], pa.binary()), "n": pa.array([b""], pa.binary())}))
        return pa.Table.from_batches(out)

    return counts.groupBy("range").applyInArrow(add_up, _COUNTS)


def _bit_map(counts: DataFrame, part: bool, map_bits: int) -> np.ndarray:
    """The map of the frequent phrases in `counts`, all or those that can be part of longer ones, put together from the ranges."""
    out = np.zeros((1 << map_bits) // 8, np.uint8)
    for row in counts.where((F.col("since") == _MAP) & (F.col("part") == part)).select("range", "keys").toLocalIterator():
        share = np.frombuffer(row["keys"], np.uint8)
        out[row["range"] * len(share):(row["range"] + 1) * len(share)] = share
    return out


def _count_scan(streams: DataFrame, now: np.ndarray, cycle_ago: np.ndarray, scan: int, first_cycle: bool, longest: int, range_bits: int,
                sent: list[Broadcast] | None = None) -> DataFrame:
    """Hashes of the phrases that are to be counted in this scan, their numbers in a few megabytes of text each, and whether they can be part of longer ones.

    The maps sent to all tasks are added to `sent`, to be destroyed once the scan is over.
    """
    maps = streams.sparkSession.sparkContext.broadcast((now, cycle_ago))
    if sent is not None:
        sent.append(maps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, earlier = maps.value
        for batch in text_batches(batches, _STREAM_BYTES):
            words = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64)
            keys: dict[bool, list[np.ndarray]] = {True: [np.zeros(0, np.uint64)], False: [np.zeros(0, np.uint64)]}
            if first_cycle:
                keys[longest > 1].append(words[words > 0])
            parts, live, known = words, _marked(frequent, words) & (words > 0), _marked(earlier, words) & (words > 0)
            for length in range(2, longest + 1):
                at = np.flatnonzero(live[:-1] & live[1:])  # both parts are frequent, so no piece ends between them
                if not len(at):
                    break
                hashes = _longer(parts, words, length, at)
                counted_before = known[at] & known[at + 1]  # the scan a cycle ago saw this same condition
                keys[length < longest].append(hashes[~counted_before])
                parts, live, known = np.zeros_like(words), np.zeros(len(words), bool), np.zeros(len(words), bool)
                parts[at], live[at], known[at] = hashes, _marked(frequent, hashes), counted_before & _marked(earlier, hashes)
            for part, own in keys.items():
                found, n = np.unique(np.concatenate(own), return_counts=True)
                yield _by_range(found, n, scan, part, range_bits)

    return streams.select("shard", "words").mapInArrow(count, _COUNTS)


def _frequent_phrases(texts: DataFrame, min_count: int, longest: int, shards: int) -> np.ndarray:
    """The map of all phrases that occur at least `min_count` times, by dynamic itemset counting."""
    with PassingTables(texts.sparkSession) as store:
        streams = texts.mapInArrow(_streams, "words binary, size bigint")  # texts are cut into words and hashed once, not in every scan
        streams = store(streams.select(F.pmod(F.xxhash64("words"), F.lit(shards)).alias("shard"), "words", "size"))
        size_bits = int(streams.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]).bit_length()
        map_bits = min(max(size_bits, _MAP_BITS[0]), _MAP_BITS[1])
        range_bits = min(max(size_bits - _RANGE_WORDS, _LEAST_RANGE_BITS), map_bits - 3)
        maps, scan, counts = [np.zeros((1 << map_bits) // 8, np.uint8)], 0, None  # the maps of the last cycle
        while True:
            cycle_ago = maps[0] if scan >= shards else np.zeros_like(maps[0])
            if scan >= shards and (maps[-1] == cycle_ago).all():
                return _bit_map(counts, False, map_bits)
            sent: list[Broadcast] = []
            new = _count_scan(streams.where(F.col("shard") == scan % shards), maps[-1], cycle_ago, scan, scan < shards, longest, range_bits, sent)
            # A phrase that is still rare a full cycle after it was first counted stays rare.
            last, total = counts, new if counts is None else counts.where(F.col("since") != _MAP).unionByName(new)
            counts = store(_added_up(total, min_count, scan + 2 - shards, range_bits, map_bits))
            for passed in sent:
                passed.destroy()  # or every scan's maps stay on disk to the end
            if last is not None:
                store.drop(last)
            maps = [*maps, _bit_map(counts, True, map_bits)][-shards - 1:]
            scan += 1


class _Names:
    """Numbers of phrases by hash. A phrase is put into words only when it is first seen."""

    def __init__(self) -> None:
        self.known, self.slot = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # in order of the hashes
        self.n = np.zeros(0, np.int64)
        self.names: list[tuple[str, str]] = []

    def count(self, hashes: np.ndarray, at: np.ndarray) -> list[int]:
        """Count phrases, and return a place of each new one. Their names are to be added in this order."""
        found, first, n = np.unique(hashes, return_index=True, return_counts=True)
        place = np.searchsorted(self.known, found)
        old = np.append(self.known, np.uint64(0))[place] == found  # no phrase has the hash 0
        self.n[self.slot[place[old]]] += n[old]
        slots = np.arange(len(self.n), len(self.n) + int((~old).sum()))
        self.known, self.slot = np.insert(self.known, place[~old], found[~old]), np.insert(self.slot, place[~old], slots)
        self.n = np.concatenate([self.n, n[~old]])
        return at[first[~old]].tolist()

    def by_range(self) -> pa.RecordBatch:
        return _named([self.names[i] for i in self.slot.tolist()], self.n[self.slot], (self.known >> np.uint64(64 - _NAME_BITS)).astype(np.int32))


def _named(names: list[tuple[str, str]], n: np.ndarray | list[int], ranges: np.ndarray) -> pa.RecordBatch:
    """Languages, phrases and their numbers, in order of their ranges, with a row for each range that has any."""
    first = np.flatnonzero(np.concatenate([[True], ranges[1:] != ranges[:-1]])[:len(ranges)])
    offsets = pa.array(np.append(first, len(ranges)), pa.int32())
    columns = {"lang": pa.array([lang for lang, _ in names], pa.string()), "phrase": pa.array([phrase for _, phrase in names], pa.string()),
               "n": pa.array(n, pa.int64())}
    return pa.RecordBatch.from_pydict({"range": pa.array(ranges[first], pa.int32()), **{c: pa.ListArray.from_arrays(offsets, v) for c, v in columns.items()}})


def _phrases_by_range(texts: DataFrame, frequent_map: np.ndarray, longest: int) -> DataFrame:
    """The frequent phrases of each task with their numbers, in a row for each range of hashes; empty phrases hold the numbers of all words."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_map)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = _Names()
        for langs, blocks in _blocks(batches):
            totals: dict[str, int] = {}
            for block, salts in blocks:
                own = langs[block.first:block.first + len(block)]
                starts, ends, piece, words = _words(block, salts)
                owner = block.owner(starts)
                for lang, n in zip(own, np.bincount(owner, minlength=len(block)).tolist()):
                    totals[lang] = totals.get(lang, 0) + n
                text = block.text.encode().lower().decode()  # bytes lower only A-Z
                parts, at = words, np.flatnonzero(_marked(frequent.value, words))
                for length in range(1, longest + 1):
                    if length > 1:
                        at = np.flatnonzero(live[:-1] & live[1:] & (piece[:-1] == piece[1:]))
                        hashes = _longer(parts, words, length, at)
                        at, hashes = (x[_marked(frequent.value, hashes)] for x in (at, hashes))
                        parts = np.zeros_like(words)
                        parts[at] = hashes
                    live = np.zeros(len(words), bool)
                    live[at] = True
                    for first in names.count(parts[at], at):
                        spans = zip(starts[first:first + length].tolist(), ends[first:first + length].tolist())
                        names.names.append((own[owner[first]], " ".join([text[a:b] for a, b in spans])))
            yield _named([(lang, "") for lang in totals], list(totals.values()), np.zeros(len(totals), np.int32))
            if len(names.known) > _NAMES_HELD:
                yield names.by_range()
                names = _Names()
        yield names.by_range()

    return texts.mapInArrow(name, _NAMED)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, shards: int = SHARDS,
                  text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of 1 to `longest` words that occur at least `min_count` times in their language.

    Returns `lang`, `phrase` (words joined by spaces) and `n`; the row with an empty phrase holds the number of all words.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    def add_up(table: pa.Table) -> pa.Table:
        phrases = pa.table({c: pc.list_flatten(table[c]) for c in ("lang", "phrase", "n")})
        sums = phrases.group_by(["lang", "phrase"]).aggregate([("n", "sum")]).select(["lang", "phrase", "n_sum"]).rename_columns(["lang", "phrase", "n"])
        return sums.filter(pc.or_(pc.greater_equal(sums["n"], min_count), pc.equal(sums["phrase"], "")))

    named = _phrases_by_range(texts, _frequent_phrases(texts, min_count, longest, shards), longest)
    return named.groupBy("range").applyInArrow(add_up, "lang string, phrase string, n bigint")


def _part(first: Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, covered_percent: int = COVERED_PERCENT,
                 top: int = TOP, shards: int = SHARDS, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `top` collocations of every language.

    Words are runs without space and tab, with A-Z lower-cased, in pieces of text
    between punctuation marks and line breaks; phrases don't cross pieces. A
    phrase of 2 to `longest` words that occurs `a` times, at least `min_count`, is cut
    into two parts that occur `l` and `r` times where floor(2,000,000 a / (l + r)) is
    least; that is its `score`. Phrases inside a longer one that accounts for
    `covered_percent` of their occurrences are left out.

    A null language is `und`, a null text has no words. Every stored row counts,
    repeated ones too. Returns `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n` (all words of the language) and `score`.
    """
    counts = stored(phrase_counts(docs, min_count, longest, shards, text_col, lang_col))
    phrases = counts.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    found = phrases.where(F.size("words") > 1).withColumnRenamed("n", "a")

    # Parts of a frequent phrase are at least as frequent, so their counts are there.
    size = F.size("words")
    cuts = found.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")).select(
        "lang", "phrase", "a", "cut", _part(F.lit(1), F.col("cut")).alias("left"), _part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    known = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (cuts.join(known.withColumnsRenamed({"part": "left", "n": "l"}), ["lang", "left"])
            .join(known.withColumnsRenamed({"part": "right", "n": "r"}), ["lang", "right"]))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "best.score", "best.l", "best.r")

    inner = found.where(size > 2).select("lang", F.col("a").alias("longer"), "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("size"))
    inner = inner.select("lang", "longer", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    inner = inner.groupBy("lang", _part(F.col("at"), F.col("size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    covered = F.lit(100).cast("decimal(3, 0)") * F.col("longer").cast("decimal(19, 0)") >= F.lit(covered_percent).cast("decimal(3, 0)") * F.col("a").cast("decimal(19, 0)")
    left = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    words = counts.where("phrase = ''").select("lang", "n")
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def documents_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of each language in the whole documents table."""
    return collocations(read_table(spark, folder, "documents"))
