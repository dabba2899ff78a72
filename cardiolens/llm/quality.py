"""Text quality: gradient-boosted trees over document statistics.

Statistics are computed in numpy for whole texts. Trees are grown on binned
statistics, level by level, from histograms of gradients, and stored as flat
arrays so that all documents of a batch walk down a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.labels import labelled_sample, one_each
from cardiolens.llm.language import id_remainder
from cardiolens.llm.textblocks import (
    SpanHashes,
    TextBlock,
    code_hashes,
    map_texts,
    mix,
    repeats,
    sums,
    text_blocks,
    word_spans,
)
from cardiolens.sources.tables import read_table

SAMPLE = 20_000
THRESHOLD = 0.3
STATISTICS = ("log_chars", "log_words", "word_length", "line_words", "upper", "digits", "marks", "symbols", "bars",
              "exclamations", "non_ascii", "capitalised", "distinct_words", "repeated_lines", "longest_word", "sentence_ends")


def text_statistics(block: TextBlock) -> np.ndarray:
    """One row of `STATISTICS` for every text; shares of an empty text are 0."""
    n, codes = len(block), block.codes
    starts, ends = word_spans(codes)
    owner = block.owner(starts)
    hashes = SpanHashes(code_hashes(codes))
    chars, words = (block.ends - block.starts).astype(float), np.bincount(owner, minlength=n)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.bincount(block.owner(np.flatnonzero(mask)), minlength=n)

    upper, digit = (codes - np.uint32(65)) < 26, (codes - np.uint32(48)) < 10
    lower = (codes - np.uint32(97)) < 26
    marks = (codes > 32) & (codes < 127) & ~upper & ~lower & ~digit
    symbols = np.isin(codes, np.frombuffer("#*$%&<>{}[]=~^_\\@".encode("utf-32-le"), np.uint32))
    breaks = np.flatnonzero(codes == 10)
    line_starts = np.concatenate([[0], breaks[:-1] + 1])
    line_owner = block.owner(line_starts)
    lines = np.bincount(line_owner, minlength=n)
    repeated_line, _ = repeats(mix(hashes.of(line_starts, breaks)) + mix(line_owner))
    repeated_word, _ = repeats(mix(hashes.of(starts, ends)) + mix(owner))
    longest = np.zeros(n)
    np.maximum.at(longest, owner, ends - starts)
    last = codes[ends - 1]
    some_chars, some_words = np.maximum(chars, 1), np.maximum(words, 1)
    return np.column_stack([
        np.log1p(chars), np.log1p(words), sums(ends - starts, owner, n) / some_words, words / lines,
        count(upper) / some_chars, count(digit) / some_chars, count(marks) / some_chars, count(symbols) / some_chars,
        count(codes == ord("|")) / some_chars, count(codes == ord("!")) / some_chars, count(codes > 127) / some_chars,
        np.bincount(owner[upper[starts]], minlength=n) / some_words,
        1 - np.bincount(owner[repeated_word], minlength=n) / some_words,
        np.bincount(line_owner[repeated_line], minlength=n) / lines, longest,
        np.bincount(owner[(last == ord(".")) | (last == ord("?"))], minlength=n) / some_words,
    ]).astype(np.float32)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: node i of a tree has children 2i+1 and 2i+2."""

    prior: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes); smaller or equal values go left
    leaf: np.ndarray  # (trees, leaves)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        score = np.full(len(rows), self.prior)
        each, inner = np.arange(len(rows)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while inner and len(rows) and node[0] < inner:  # all rows are on the same level
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            score += leaf[node - inner]
        return 1 / (1 + np.exp(-score))


def grow_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
               rate: float = 0.15, smoothing: float = 2.0) -> BoostedTrees:
    """Boost trees on logistic loss. Each level takes one histogram of
    gradients by node, statistic and bin. Without rows, every score is 0.5;
    with one class only, every score is close to that class."""
    inner, (n, width) = 2**depth - 1, rows.shape
    share = (labels.sum() + 0.5) / (n + 1)
    prior = float(np.log(share / (1 - share)))
    if n == 0:
        return BoostedTrees(prior, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T  # (width, bins - 1)
    binned = np.column_stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)])
    score = np.full(n, prior)
    made: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, threshold, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            cell = (((node - first)[:, None] * width + np.arange(width)) * bins + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(x, width), nodes * width * bins).reshape(nodes, width, bins).cumsum(axis=2)
                    for x in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing) - all_g**2 / (all_h + smoothing))[:, :, :-1]
            best = gain.reshape(nodes, -1).argmax(axis=1)
            split = gain.reshape(nodes, -1)[np.arange(nodes), best] > 1e-6
            at_feature, at_bin = best // (bins - 1), best % (bins - 1)
            feature[first:first + nodes] = at_feature
            threshold[first:first + nodes] = np.where(split, cuts[at_feature, at_bin], np.inf)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        place = node - inner
        leaf = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, weight, inner + 1) + smoothing)
        score += leaf[place]
        made.append((feature, threshold, leaf))
    return BoostedTrees(prior, *(np.stack(x) for x in zip(*made)))


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE,
                  id_col: str = "doc_id", text_col: str = "text") -> BoostedTrees:
    """Fit the trees on at most `sample` labelled documents. Their statistics,
    a few numbers each, are all that the driver receives."""
    chosen = labelled_sample(docs, labels, label, sample, id_col, text_col)
    keyed = chosen.select(F.struct("id", "label").alias("known"), "text")
    measured = one_each(map_texts(keyed, "statistics array<float>", _statistics_lists, "known"), "known").toPandas()
    rows = np.array(measured["statistics"].tolist(), np.float32).reshape(-1, len(STATISTICS))
    known = sorted((r["id"], r["label"], i) for i, r in enumerate(measured["known"]))
    order = [i for *_, i in known]
    return grow_trees(rows[order], np.array([label for _, label, _ in known], float))


def _statistics_lists(texts: list) -> dict[str, object]:
    parts = [text_statistics(block) for block in text_blocks(texts)]
    return {"statistics": np.concatenate(parts).tolist() if parts else []}


def score_quality(docs: DataFrame, trees: BoostedTrees, threshold: float = THRESHOLD, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id, `score` (0 to 1, higher is better text) and `predicted` (1 from
    `threshold` on) of every document. A null text is scored as an empty one."""

    def compute(texts: list) -> dict[str, object]:
        parts = [trees.probability(text_statistics(block)) for block in text_blocks(texts)]
        score = np.concatenate(parts) if parts else np.zeros(0)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, "score double, predicted int", compute, id_col, text_col)


def documents_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document. One of five parts by id is held out from
    learning, and marked so that accuracy can be measured on it."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    trees = train_quality(docs, labels.where(id_remainder("doc_id", 5) != 0))
    found = score_quality(docs, trees)
    return found.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
