"""Spelling variants: words one edit away from a much more frequent word.

The sorted vocabulary is compared with itself by dynamic programming. Words with
the same beginning share the rows of the edit matrix up to there, so each row is
computed once for a whole range of the list, and a range is left as soon as its
common beginning is more than one edit away. Only three cells of a row matter.

Two words that differ by one edit are equal before and after some part of the
longer one. Lists that grow too long are therefore cut in two: words that agree
outside the first half of that part, and words that agree outside the second.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.stored import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_CHARS = 7
MIN_COUNT = 2
#: A word is a variant if its neighbour is at least so many times as frequent.
RATIO = 10
#: Longest list of words that is scanned as a whole, and longest part of a word in which an edit is searched.
LIST_WORDS = 1_000
LIST_CHARS = 64
_HELD_WORDS = 500_000
_ROWS_AT_ONCE = 20_000


def word_counts(docs: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, text_col: str = "text") -> DataFrame:
    """How often each word occurs: `word` and `n`.

    Words are runs of letters (A to Z and those of Latin-1) in whole texts, with A-Z
    lower-cased. Shorter and rarer ones are left out. A null text has no words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            long = {word: n for word, n in held.items() if len(word) >= min_chars}
            return pa.RecordBatch.from_pydict({"word": pa.array(list(long), pa.string()), "n": pa.array(list(long.values()), pa.int64())})

        for batch in batches:
            for text in batch.column(0):
                held.update(WORD.findall((text.as_py() or "").encode().lower().decode()))  # bytes lower only A-Z
                if len(held) > _HELD_WORDS:
                    yield flushed()
                    held.clear()
        yield flushed()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def near_in_lists(starts: np.ndarray, codes: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ordered pairs of strings of the same list that are exactly one edit apart, and the length of their common beginning.

    String i is `codes[begins[i]:begins[i] + lengths[i]]`. Lists follow one another,
    each sorted and without repeats; `starts` marks their first strings.
    """
    n = len(begins)
    owner = np.cumsum(starts) - 1
    first = np.flatnonzero(starts)
    lists = np.append(first, n)
    # One row of work: a range of the list with a common beginning, a word looked up in it, and the row's three cells.
    query = np.arange(n)
    low, high = lists[owner], lists[owner + 1]
    before, level, after = np.full(n, 2, np.int8), np.zeros(n, np.int8), np.ones(n, np.int8)
    shared = np.zeros(n, np.int64)
    new_range = starts.copy()  # where the beginnings of the present length change
    padded = np.append(codes, np.zeros(3, codes.dtype))

    def letter(word: np.ndarray, at: np.ndarray | int) -> np.ndarray:
        """The character at a place; 0 outside the word."""
        inside = (at >= 0) & (at < lengths[word])
        return np.where(inside, padded[np.where(inside, begins[word] + at, 0)], 0)

    single = np.flatnonzero((lengths == 1) & (lengths[first][owner] == 0))  # one edit from an empty string, which sorts first
    found = [(single, first[owner[single]], np.zeros(len(single), np.int64))]
    for depth in range(int(lengths.max(initial=0))):
        here = letter(np.arange(n), depth)
        new_range = new_range | np.concatenate([[True], here[1:] != here[:-1]])
        ranges = np.flatnonzero(new_range & (lengths > depth))
        ends = np.append(np.flatnonzero(new_range), n)
        a, b = np.searchsorted(ranges, low), np.searchsorted(ranges, high)
        parent = np.repeat(np.arange(len(query)), b - a)
        low = ranges[np.arange(len(parent)) - np.repeat(np.cumsum(b - a) - (b - a), b - a) + a[parent]]
        high, query, shared = ends[np.searchsorted(ends, low, "right")], query[parent], shared[parent]
        char = here[low]
        # Cells for the looked-up word's first depth, depth + 1 and depth + 2 characters.
        size = lengths[query]
        cell0 = np.minimum(level[parent] + 1, before[parent] + (letter(query, depth - 1) != char))
        cell1 = np.minimum(np.minimum(after[parent], cell0) + 1, level[parent] + (letter(query, depth) != char))
        cell1 = np.where(size >= depth + 1, cell1, 2)
        cell2 = np.where(size >= depth + 2, np.minimum(cell1 + 1, after[parent] + (letter(query, depth + 1) != char)), 2)
        shared = np.where(cell1 == 0, depth + 1, shared)
        alive = np.minimum(np.minimum(cell0, cell1), cell2) <= 1
        low, high, query, shared, size = low[alive], high[alive], query[alive], shared[alive], size[alive]
        before, level, after = (np.minimum(c[alive], 2).astype(np.int8) for c in (cell0, cell1, cell2))
        # The first string of a range may end here.
        gap = size - depth - 1
        distance = np.select([gap == -1, gap == 0, gap == 1], [before, level, after], 2)
        hit = (lengths[low] == depth + 1) & (distance == 1)
        found.append((query[hit], low[hit], shared[hit]))
        if not len(query):
            break
    return tuple(np.concatenate(part) for part in zip(*found))


def _lists(words: DataFrame, list_words: int, list_chars: int) -> DataFrame:
    """Words dealt to lists so that any two that are one edit apart meet in exactly one of them, the
    list of their longer length (`size`), where they agree outside the characters `low` to `high` of the longer."""
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size")).withColumns(
        {"low": F.lit(0), "high": F.col("size")})
    done: list[DataFrame] = []
    key = ["size", "low", "high", "outside"]
    while True:
        short = F.col("size") - length
        rows = rows.withColumn("outside", F.concat(F.expr("substring(word, 1, low)"), F.lit(" "), F.substr("word", F.col("high") - short + 1)))
        sizes = stored(rows.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1"))
        rows = stored(rows.join(sizes, key))
        whole = (F.col("members") <= list_words) & (F.col("high") - F.col("low") <= list_chars) | (F.col("high") - F.col("low") <= 1)
        done.append(rows.where(whole).drop("members"))
        rows = rows.where(~whole)
        if rows.isEmpty():
            break
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        rows = rows.select("word", "n", "size", F.explode(halves).alias("half")).select("word", "n", "size", "half.*")
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def _scan(batch: pa.Table) -> pa.RecordBatch:
    """Near words of each word in whole lists: how many, and the most frequent one."""
    words, counts = batch.column("word").combine_chunks(), batch.column("n").to_numpy()
    starts = np.zeros(len(words), bool)
    starts[0] = True
    for name in ("size", "low", "high", "outside"):
        column = batch.column(name).combine_chunks()
        starts[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    size, low, high = (batch.column(name).to_numpy().astype(np.int64) for name in ("size", "low", "high"))
    texts = words.to_pylist()
    codes = np.frombuffer("".join([*texts, "  "]).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths) - lengths
    short = size - lengths
    query, near, shared = near_in_lists(starts, codes, begins + low, high - short - low)
    longer = np.where(short[query] == 0, query, near)
    # Two short words meet in the list of their own length. A letter of a run that goes on behind this part is missing there.
    last = begins[longer] + high[longer] - 1
    goes_on = (short[query] != short[near]) & (shared == (high - low)[longer] - 1) & (high[longer] < size[longer]) & (codes[last] == codes[last + 1])
    real = (short[query] + short[near] < 2) & ~goes_on
    query, near = query[real], near[real]
    place = np.empty(len(texts), np.int64)
    place[np.array(sorted(range(len(texts)), key=texts.__getitem__), np.int64)] = np.arange(len(texts))
    order = np.lexsort([place[near], -counts[near], query])
    query, near = query[order], near[order]
    found, first, n = np.unique(query, return_index=True, return_counts=True)
    best = near[first]
    return pa.RecordBatch.from_pydict({"word": words.take(pa.array(found)), "n_near": pa.array(n, pa.int64()),
                                       "near": words.take(pa.array(best)), "near_n": pa.array(counts[best], pa.int64())})


def near_words(words: DataFrame, list_words: int = LIST_WORDS, list_chars: int = LIST_CHARS) -> DataFrame:
    """Number of words exactly one inserted, deleted or replaced character away (`n_near`) and the
    most frequent of them (`near`, `near_n`; ties to the first in code-point order), for every word that has any."""
    key = ["size", "low", "high", "outside"]
    inside = F.expr("substring(word, low + 1, high - low - (size - length(word)))")
    lists = _lists(words, list_words, list_chars).repartition(*key).sortWithinPartitions(*key, inside)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < _ROWS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            last = table.slice(len(table) - 1).select(key).to_pylist()[0]
            same = pc.and_kleene(pc.and_(pc.equal(table["size"], last["size"]), pc.equal(table["low"], last["low"])),
                                 pc.and_(pc.equal(table["high"], last["high"]), pc.equal(table["outside"], last["outside"])))
            cut = pc.index(same, True).as_py()  # the last list may go on in the next batch
            if cut:
                yield _scan(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if held:
            yield _scan(pa.Table.from_batches(held))

    found = lists.select(*key, "word", "n").mapInArrow(scan, "word string, n_near bigint, near string, near_n bigint")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to. Every round doubles the steps taken, and as a
    form is many times as frequent as its word, a few rounds reach the end."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def spelling_variants(words: DataFrame, ratio: int = RATIO, list_words: int = LIST_WORDS, list_chars: int = LIST_CHARS) -> DataFrame:
    """Group spelling variants around frequent words.

    `words` has distinct words and their counts `n`. Returns each `word` with its `form`, the
    most frequent word exactly one edit away if that is at least `ratio` times as
    frequent, else null; `root`, where following the forms ends, the word itself if
    it has none; `n`, `n_near` (words one edit away) and `form_n`. Rows with a null
    word are left out. No words give no rows.
    """
    words = stored(words.where("word is not null").select("word", "n"))
    near = stored(near_words(words, list_words, list_chars))
    known = stored(words.join(near, "word", "left").select(
        "word", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near_n")).alias("form_n")))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def text_spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`spelling_variants` over the words of whole texts."""
    return spelling_variants(word_counts(docs, text_col=text_col))
