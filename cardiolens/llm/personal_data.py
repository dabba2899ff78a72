"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find what is written by the book. A skip-chain conditional random
field then judges every word with a digit or an @ in its context. Words next to
each other share a potential, and so do repeated or similar words far apart, so
that a number found once by its pattern is also found where only a part of it is
written. Loopy message passing settles all words of a text together, with the
words inside pattern matches as evidence.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.stored import stored
from cardiolens.llm.textblocks import TextBlock, map_texts, text_blocks, word_spans
from cardiolens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Words from which the field is learned.
SAMPLE = 30_000
#: How sure the field must be of a word outside all patterns.
MIN_PROBABILITY = 0.9
#: How much two linked words favour one label before anything is learned.
AGREEMENT = 4.0
_LABELS = len(KINDS) + 1  # the last one is no personal data
_OTHER = len(KINDS)
_FEATURES = 1 << 14

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")

Span = tuple[int, int, int]


def _emails(text: str) -> Iterator[Span]:
    """Each @ is looked at once, so that long words don't make the search slow."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        start = at
        while start > end and _LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield 0, start, end
        else:
            end = at + 1
        at = max(end, at + 1)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number is its right check digit."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of the four patterns as (kind, start, end), by kind and start; and matches that fail their check."""
    found, failed = list(_emails(text)), []
    for match in _IP.finditer(text):
        right = all(len(own := part.lstrip("0")) <= 3 and int(own or 0) <= 255 for part in match.groups())
        (found if right else failed).append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGITS.sub("", match[0]) if match.end() - match.start() < 64 else ""
        right = 16 <= len(digits) <= 19 and passes_luhn(digits)
        (found if right else failed).append((2, *match.span()))
    for match in _PHONE.finditer(text):
        right = 8 <= len(_NOT_DIGITS.sub("", match[0])) <= 15
        (found if right else failed).append((3, *match.span()))
    return found, failed


@dataclass
class Words:
    """The words of a block that hold a digit or an @, and what is known about them."""

    text: np.ndarray  # the text each word is in
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    label: np.ndarray  # the kind of the pattern match it is in, or _OTHER
    unsure: np.ndarray  # part of a match that failed its check
    next_to: np.ndarray  # pairs of neighbours
    linked: np.ndarray  # pairs of repeated or similar words


def _features(word: str, before: str, after: str) -> list[int]:
    shape = re.sub("[A-Za-z]+", "a", re.sub("[0-9]", "9", word[:40]))
    told = (shape, re.sub("9+", "9", shape), f"<{before}", f">{after}", f"#{min(sum(c.isdigit() for c in word[:40]), 20)}")
    return [zlib.crc32(f"{i}{t}".encode()) % _FEATURES for i, t in enumerate(told)]


def _pairs(groups: dict[object, list[int]]) -> list[tuple[int, int]]:
    """Each word with the next one of its group: enough to hold a group together, however large."""
    return [pair for own in groups.values() for pair in zip(own, own[1:])]


def _words(block: TextBlock, spans: list[list[Span]], failed: list[list[Span]]) -> Words:
    starts, ends = word_spans(block.codes)
    telling = np.concatenate([[0], np.cumsum(((block.codes - np.uint32(48)) < 10) | (block.codes == 64))])
    at = np.flatnonzero(telling[ends] > telling[starts])
    owner = block.owner(starts[at]) if len(at) else at

    def word(i: int) -> str:
        return block.text[starts[i]:min(ends[i], starts[i] + 200)] if 0 <= i < len(starts) else ""

    features, same = [], {}
    for i, (k, text) in enumerate(zip(at.tolist(), owner.tolist())):
        features.append(_features(word(k), word(k - 1).lower(), word(k + 1).lower()))
        plain = re.sub("[^a-z0-9@]", "", block.text[starts[k]:ends[k]].lower())
        digits = _NOT_DIGITS.sub("", plain)
        if len(plain) > 4:
            same.setdefault((text, plain), []).append(i)
        if len(digits) > 6:
            same.setdefault((text, digits[-7:], "end"), []).append(i)
    label, unsure = np.full(len(at), _OTHER), np.zeros(len(at), bool)
    for known, matches in ((True, spans), (False, failed)):
        for text in {*owner.tolist()}:
            for kind, a, b in reversed(matches[text]):
                inside = slice(np.searchsorted(ends[at], block.starts[text] + a, "right"), np.searchsorted(starts[at], block.starts[text] + b))
                if known:
                    label[inside] = kind
                else:
                    unsure[inside] = True
    near = np.flatnonzero((at[1:] == at[:-1] + 1) & (owner[1:] == owner[:-1]))
    linked = sorted(set(_pairs(same)))
    return Words(owner, starts[at], ends[at], np.array(features, np.int64).reshape(-1, 5), label, unsure & (label == _OTHER),
                 np.column_stack([near, near + 1]), np.array(linked, np.int64).reshape(-1, 2))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def pass_messages(unary: np.ndarray, edges: np.ndarray, potentials: np.ndarray, rounds: int = 20, damping: float = 0.3) -> np.ndarray:
    """Probability of every label of every node by loopy belief propagation; exact where edges form no loop.

    `potentials[e, x, y]` is what edge e adds when its two nodes have labels x and y.
    """
    sender, receiver = (np.concatenate([edges[:, i], edges[:, 1 - i]]) for i in (0, 1))
    pair = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(sender)), len(edges))
    message = np.zeros((len(sender), unary.shape[1]))
    for _ in range(rounds if len(edges) else 0):
        belief = unary.copy()
        np.add.at(belief, receiver, message)
        new = _log_sum((belief[sender] - message[back])[:, :, None] + pair, axis=1)
        message = damping * message + (1 - damping) * (new - _log_sum(new, axis=1)[:, None])
    belief = unary.copy()
    np.add.at(belief, receiver, message)
    return np.exp(belief - _log_sum(belief, axis=1)[:, None])


@dataclass(frozen=True)
class SkipChain:
    """Weights of features, of neighbouring labels, and of one label for linked words."""

    bias: np.ndarray
    features: np.ndarray
    neighbours: np.ndarray
    agreement: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        unary = self.bias + self.features[words.features].sum(axis=1)
        known = words.label < _OTHER
        unary[known] = np.where(np.arange(_LABELS) == words.label[known, None], 0, -30)
        edges = np.concatenate([words.next_to, words.linked])
        potentials = np.concatenate([np.broadcast_to(self.neighbours, (len(words.next_to), _LABELS, _LABELS)),
                                     np.broadcast_to(np.diag(self.agreement), (len(words.linked), _LABELS, _LABELS))])
        return pass_messages(unary, edges, potentials)


def fit_skip_chain(features: np.ndarray, label: np.ndarray, before: np.ndarray, after: np.ndarray, linked: np.ndarray,
                   steps: int = 150, rate: float = 0.1, decay: float = 1e-4) -> SkipChain:
    """Fit by the likelihood of each word's label given those around it.

    `before` and `after` are the neighbours' labels, `_LABELS` for none; `linked[i, y]` counts the words linked
    with word i that have label y. Without words, nothing is ever found.
    """
    weights = [np.zeros(_LABELS), np.zeros((_FEATURES, _LABELS)), np.zeros((_LABELS + 1, _LABELS + 1)), np.full(_LABELS, AGREEMENT)]
    if not len(label):
        weights[0][_OTHER] = 30
    start = [w.copy() for w in weights]
    seen = [np.full(w.shape, 1e-8) for w in weights]
    truth = np.eye(_LABELS)[label]
    for _ in range(steps if len(label) else 0):
        bias, own, near, agree = weights
        score = bias + own[features].sum(axis=1) + near[before, :_LABELS] + near.T[after, :_LABELS] + linked * agree
        error = (np.exp(score - _log_sum(score, axis=1)[:, None]) - truth) / len(label)
        slopes = [error.sum(axis=0), np.zeros_like(own), np.zeros_like(near), (error * linked).sum(axis=0)]
        for y in range(_LABELS):
            slopes[1][:, y] = np.bincount(features.ravel(), np.repeat(error[:, y], features.shape[1]), _FEATURES)
            slopes[2][:, y] += np.bincount(before, error[:, y], _LABELS + 1)
            slopes[2][y] += np.bincount(after, error[:, y], _LABELS + 1)
        for w, first, total, slope in zip(weights, start, seen, slopes):
            slope = slope + decay * (w - first)
            total += slope**2
            w -= rate * slope / np.sqrt(total)
        weights[2][_LABELS] = weights[2][:, _LABELS] = 0  # no neighbour, no say
    return SkipChain(weights[0], weights[1], weights[2][:_LABELS, :_LABELS], weights[3])


def _spans_of(block: TextBlock, texts: list) -> tuple[list[list[Span]], list[list[Span]]]:
    """Pattern matches of every text of a block. Only texts with a digit or an @ are searched."""
    telling = np.flatnonzero(((block.codes - np.uint32(48)) < 10) | (block.codes == 64))
    worth = set(np.unique(block.owner(telling)).tolist())
    both = [pattern_spans(texts[block.first + i]) if i in worth else ([], []) for i in range(len(block))]
    return [found for found, _ in both], [failed for _, failed in both]


def train_personal_data(docs: DataFrame, sample: int = SAMPLE, text_col: str = "text") -> SkipChain:
    """Learn from at most `sample` words with a digit or an @, picked by a hash of their context.

    The pattern matches are the labels. Words in matches that failed their check have none.
    """

    def compute(texts: list) -> dict[str, object]:
        rows: list[list[list[int]]] = []
        for block in text_blocks(texts):
            words = _words(block, *_spans_of(block, texts))
            label = np.where(words.unsure, _LABELS, words.label)
            before, after = np.full((2, len(label)), _LABELS)
            before[words.next_to[:, 1]] = label[words.next_to[:, 0]]
            after[words.next_to[:, 0]] = label[words.next_to[:, 1]]
            linked = np.zeros((len(label), _LABELS + 1), np.int64)
            np.add.at(linked, (words.linked[:, 0], label[words.linked[:, 1]]), 1)
            np.add.at(linked, (words.linked[:, 1], label[words.linked[:, 0]]), 1)
            table = np.column_stack([label, before, after, linked[:, :_LABELS], words.features])
            own: list[list[list[int]]] = [[] for _ in range(len(block))]
            for text, row in zip(words.text.tolist(), table.tolist()):
                if row[0] < _LABELS:
                    own[text].append(row)
            rows += own
        return {"words": rows}

    found = map_texts(docs.where(F.col(text_col).rlike("[0-9@]")).withColumn("id", F.lit(0)), "words array<array<int>>", compute, "id", text_col)
    words = found.select(F.explode("words").alias("word")).distinct()  # repeated texts teach nothing new
    picked = stored(words.orderBy(F.xxhash64("word"), "word").limit(sample))
    chosen = np.array([r[0] for r in picked.collect()], np.int64).reshape(-1, 8 + _LABELS)
    return fit_skip_chain(chosen[:, 3 + _LABELS:], chosen[:, 0], chosen[:, 1], chosen[:, 2], chosen[:, 3:3 + _LABELS])


def _added(block: TextBlock, words: Words, probability: np.ndarray, sure: float) -> Iterator[tuple[int, Span]]:
    """Spans of words that the field is sure of and no pattern found. Neighbours of one kind make one span."""
    kind = np.where(probability[:, :_OTHER].max(axis=1, initial=0) >= sure, probability[:, :_OTHER].argmax(axis=1), _OTHER)
    kind[words.label < _OTHER] = _OTHER
    at = np.flatnonzero(kind < _OTHER)
    follows = set(words.next_to[:, 1].tolist())
    run = np.cumsum([i not in follows or kind[i - 1] != kind[i] for i in at.tolist()])
    for _, own in groupby(zip(run.tolist(), at.tolist()), key=lambda pair: pair[0]):
        members = [i for _, i in own]
        first, last = members[0], members[-1]
        text = int(words.text[first])
        a, b = int(words.starts[first]), int(words.ends[last])
        while a < b and not (block.text[a].isalnum() or block.text[a] in "+("):
            a += 1
        while a < b and not (block.text[b - 1].isalnum() or block.text[b - 1] == ")"):
            b -= 1
        if a < b:
            yield text, (int(kind[first]), a - int(block.starts[text]), b - int(block.starts[text]))


def find_personal_data(docs: DataFrame, model: SkipChain, min_probability: float = MIN_PROBABILITY,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the `spans` of personal data of every document, by kind and start.

    A span has its `kind`, `start` and `end` (exclusive, in characters), and `by_pattern`, which
    tells matches of the patterns from what the field added. Those of one kind don't
    overlap. A null or empty text has no spans; repeated rows get equal ones.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(model)  # a fixed size

    def compute(texts: list) -> dict[str, object]:
        out = []
        for block in text_blocks(texts):
            spans, failed = _spans_of(block, texts)
            found = [[(*span, True) for span in own] for own in spans]
            words = _words(block, spans, failed)
            for text, span in _added(block, words, shipped.value.probabilities(words), min_probability):
                found[text].append((*span, False))
            out += [[{"kind": KINDS[k], "start": a, "end": b, "by_pattern": base} for k, a, b, base in sorted(own)] for own in found]
        return {"spans": out}

    return map_texts(docs, "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>", compute, id_col, text_col)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole documents table: numbers by kind and a digest of the pattern matches, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, train_personal_data(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [_count(base, kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
