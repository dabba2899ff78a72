"""Toxicity: a factorization machine over hashed terms.

Terms are the lower-cased words of a text and their first letters, which
words of one stem share. Besides a weight, each term has a short vector, and
the product of two terms' vectors adds to the score whenever both occur, so
the model learns pairs, such as an insult next to the name of a group, that
a sum of weights can't tell from either word alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm.labels import labelled_sample, one_each
from cardiolens.llm.language import id_remainder
from cardiolens.llm.textblocks import SpanHashes, TextBlock, code_hashes, map_texts, mix, text_blocks
from cardiolens.sources.tables import read_table

SAMPLE = 20_000
THRESHOLD = 0.3
TERM_BITS = 20
STEM_LENGTHS = (4, 5, 6)

_lower: np.ndarray | None = None


def _lower_letters() -> np.ndarray:
    """For every code point the lower-case letter, or 0 for other characters."""
    global _lower
    if _lower is None:
        _lower = np.zeros(0x110000, np.uint32)
        for code in range(0x110000):
            if (char := chr(code)).isalpha():
                _lower[code] = ord(char.lower()[0])
    return _lower


def hashed_terms(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) pairs of a block: each word and each of its stems, as they occur."""
    letters = _lower_letters()[block.codes]
    inside = np.concatenate([[False], letters > 0])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    owner, hashes = block.owner(starts), SpanHashes(code_hashes(letters))
    keys, owners = [hashes.of(starts, ends)], [owner]
    for length in STEM_LENGTHS:
        long = ends - starts >= length
        keys.append(hashes.of(starts[long], starts[long] + length) + np.uint64(length))
        owners.append(owner[long])
    return np.concatenate(owners), (mix(np.concatenate(keys)) >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def _distinct(owner: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique((owner << TERM_BITS) | terms)
    return pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """`slot` gives a term's row in `weights` and `vectors`, or -1 for terms not learned."""

    bias: float
    slot: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray

    def probability(self, block: TextBlock) -> np.ndarray:
        owner, terms = hashed_terms(block)
        known = self.slot[terms] >= 0
        owner, terms = _distinct(owner[known], terms[known])
        return _sigmoid(_scores(self.bias, self.weights, self.vectors, owner, self.slot[terms], len(block))[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _scores(bias: float, weights: np.ndarray, vectors: np.ndarray, owner: np.ndarray, rows: np.ndarray,
            n: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores of n texts, and the sum of the vectors of each text's terms."""
    own = vectors[rows]
    total = np.column_stack([np.bincount(owner, own[:, k], n) for k in range(vectors.shape[1])])
    squares = np.bincount(owner, (own**2).sum(axis=1), n)
    return bias + np.bincount(owner, weights[rows], n) + ((total**2).sum(axis=1) - squares) / 2, total


def _descend(rows: list[np.ndarray], labels: np.ndarray, bias: float, size: int, factors: int, passes: int, batch: int,
             rate: float, decay: float, seed: int) -> np.ndarray:
    """Weight (column 0) and vector of `size` terms, fitted by AdaGrad on logistic loss."""
    rng = np.random.default_rng(seed)
    table = np.column_stack([np.zeros(size), rng.normal(0, 0.01, (size, factors))])
    seen = np.full(table.shape, 1e-3)
    for _ in range(passes):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            chosen = order[start:start + batch]
            sizes = [len(rows[i]) for i in chosen]
            own, owner = np.concatenate([rows[i] for i in chosen]), np.repeat(np.arange(len(chosen)), sizes)
            score, total = _scores(bias, table[:, 0], table[:, 1:], owner, own, len(chosen))
            error = (_sigmoid(score) - labels[chosen])[owner]
            touched, place = np.unique(own, return_inverse=True)
            slope = np.column_stack([np.bincount(place, error, len(touched)), *(
                np.bincount(place, error * (total[owner, k] - table[own, 1 + k]), len(touched)) for k in range(factors))])
            slope = slope / len(chosen) + decay * table[touched]
            seen[touched] += slope**2
            table[touched] -= rate * slope / np.sqrt(seen[touched])
    return table


def _telling_in_pairs(rows: list[np.ndarray], errors: np.ndarray, size: int, deviations: float, signs: int = 32,
                      min_texts: int = 30, seed: int = 7) -> np.ndarray:
    """Whether each of `size` terms tells, together with some other term, what a model got wrong.

    Every text gets the sums of random signs of its terms. If errors in the texts of
    one term depend on another term, they go along with that term's signs. The sum
    over the term's texts is then larger than its spread by chance, without any pair being counted.
    What all texts have in common, an average error, tells nothing and is taken off.
    Terms of fewer than `min_texts` texts are left out, as these share too many ordinary words by chance."""
    errors = errors - errors.mean() if len(errors) else errors
    sign = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (size, signs))
    texts = np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64), minlength=size)
    found, expected = np.zeros((size, signs)), np.zeros(size)
    for own, error in zip(rows, errors):
        if len(own) > 1:
            other = sign[own].sum(axis=0, dtype=np.int32) - sign[own]
            found[own] += error / np.sqrt(len(own) - 1) * other
            expected[own] += error**2
    ratio = (found**2).mean(axis=1) / np.maximum(expected, 1e-9)
    return (texts >= min_texts) & (ratio > 1 + deviations * np.sqrt(2 / signs))


def fit_machine(terms: list[np.ndarray], labels: np.ndarray, factors: int = 4, passes: int = 12, batch: int = 64,
                rate: float = 0.1, decay: float = 1e-4, min_docs: int = 4, min_deviations: float = 3.0,
                open_error: float = 0.1, min_open: float = 0.2, pair_deviations: float = 6.0, max_wrong: float = 0.5,
                seed: int = 5) -> FactorizationMachine:
    """Fit the machine to texts given by their distinct terms.

    A term is learned if it occurs in at least `min_docs` of the documents and
    its share of positive ones is at least `min_deviations` standard deviations
    from that of all documents; the thousands of ordinary words in a long text
    would otherwise drown the few that matter. Texts on which this model errs by more
    than `open_error`, if they are more than `min_open` of the number of positive ones, then show
    which terms may matter only next to others. They are learned
    too if fewer than `max_wrong` of the wrong decisions on a fifth of the texts, left
    out of all this, remain: each further term also adds noise.
    Without documents, every score is 0.5."""
    slot = np.full(1 << TERM_BITS, -1, np.int32)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    found, positive = np.zeros((2, 1 << TERM_BITS), np.int32)
    for own, label in zip(terms, labels):  # a text's terms are distinct
        found[own] += 1
        if label:
            positive[own] += 1
    bias = float(np.log(share / (1 - share)))

    def fitted(learned: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The table of `learned` terms, fitted to the chosen texts, and the errors on all texts."""
        slot[:] = -1
        slot[learned] = np.arange(len(learned))
        rows = [own[own >= 0] for own in (slot[t] for t in terms)]
        table = _descend([rows[i] for i in chosen], labels[chosen], bias, len(learned), factors, passes, batch, rate, decay, seed)
        score = [_scores(bias, table[:, 0], table[:, 1:], np.zeros(len(own), int), own, 1)[0][0] for own in rows]
        return table, labels - _sigmoid(np.array(score))

    deviations = (positive - share * found) / np.sqrt(np.maximum(found, 1) * share * (1 - share))
    learned = np.flatnonzero((found >= min_docs) & (np.abs(deviations) >= min_deviations))
    every = np.arange(len(terms))
    test = every % 5 == 0
    table, errors = fitted(learned, every)
    undecided = np.flatnonzero((np.abs(errors) > open_error) & ~test)
    if len(undecided) > min_open * labels.sum():
        frequent = np.flatnonzero(found >= min_docs)
        place = np.full(1 << TERM_BITS, -1, np.int32)
        place[frequent] = np.arange(len(frequent))
        left = [own[own >= 0] for own in (place[terms[i]] for i in undecided)]
        more = np.union1d(learned, frequent[_telling_in_pairs(left, errors[undecided], len(frequent), pair_deviations)])
        wrong = [np.count_nonzero((labels - fitted(t, every[~test])[1] >= THRESHOLD)[test] != labels[test]) for t in (learned, more)]
        table, _ = fitted(more if wrong[1] < max_wrong * wrong[0] else learned, every)
    return FactorizationMachine(bias, slot, table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32))


def train_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE,
                   id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Fit the machine on at most `sample` labelled documents, whose distinct
    term numbers are all that the driver receives."""
    chosen = labelled_sample(docs, labels, label, sample, id_col, text_col)
    keyed = chosen.select(F.struct("id", "label").alias("known"), "text")

    def compute(texts: list) -> dict[str, object]:
        out: list[np.ndarray] = []
        for block in text_blocks(texts):
            owner, terms = _distinct(*hashed_terms(block))
            out += np.split(terms.astype(np.int32), np.searchsorted(owner, np.arange(1, len(block))))
        return {"terms": out}

    measured = one_each(map_texts(keyed, "terms array<int>", compute, "known"), "known").toArrow()
    known, flat = measured.column("known").to_pylist(), measured.column("terms").combine_chunks()
    bounds = flat.offsets.to_numpy()
    terms = [flat.values.to_numpy()[a:b] for a, b in zip(bounds, bounds[1:])]
    order = sorted(range(len(known)), key=lambda i: (known[i]["id"], known[i]["label"], i))
    return fit_machine([terms[i] for i in order], np.array([known[i]["label"] for i in order], float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, threshold: float = THRESHOLD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, `score` (0 to 1, higher is more toxic) and `predicted` (1 from
    `threshold` on) of every document. A null text is scored as an empty one."""

    def compute(texts: list) -> dict[str, object]:
        parts = [machine.probability(block) for block in text_blocks(texts)]
        score = np.concatenate(parts) if parts else np.zeros(0)
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    return map_texts(docs, "score double, predicted int", compute, id_col, text_col)


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document. One of four parts by id is held out from
    learning, and marked so that accuracy can be measured on it."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    machine = train_toxicity(docs, labels.where(id_remainder("doc_id", 4) != 2))
    found = score_toxicity(docs, machine)
    return found.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
