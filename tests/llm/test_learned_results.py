"""Learned models, measured on documents they have not seen, and on odd rows."""

import math
import random

import numpy as np

from cardiolens.llm import language, quality, toxicity
from cardiolens.llm.textblocks import text_blocks
from tests.llm.samples import documents, odd_texts, sentence

LETTERS = {"xa": "aeioulmnr", "xb": "kztpskvygo", "xc": "абвгдеи"}


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    langs = list(LETTERS)
    texts = [sentence(rng, rng.randint(15, 60), LETTERS[langs[i % 3]]) for i in range(240)]
    known, _ = documents(spark, texts[:120], langs=langs)
    prototypes = language.language_prototypes(known)
    assert set(prototypes) == {*langs}
    unseen, rows = documents(spark, [*texts[120:], *odd_texts(), "123 !?"], langs=langs)
    found = {r["doc_id"]: r for r in language.identify_language(unseen, prototypes).collect()}
    assert np.mean([found[i]["lang_pred"] == langs[i % 3] for i in range(120)]) > 0.97
    for i, text, *_ in rows[120:]:
        without = not any(c.isalpha() for c in text or "")
        assert (found[i]["lang_pred"] == "und") == without and 0 <= found[i]["score"] <= 1
    assert language.language_prototypes(known.limit(0)) == {}
    assert {r["lang_pred"] for r in language.identify_language(unseen, {}).collect()} == {"und"}
    assert language.identify_language(unseen.limit(0), prototypes).count() == 0


def label_table(spark, name, labels):
    rows = [*enumerate(labels), (None, 1), (0, None), (0, labels[0])]
    return spark.createDataFrame(rows, f"doc_id bigint, {name} int").selectExpr("*", "'x' AS text", "1 AS id")


def test_quality_of_unseen_texts(spark):
    """Made-up junk: shouted words and symbols among ordinary sentences."""
    rng = random.Random(2)
    labels = [i % 3 > 0 for i in range(300)]
    texts = [t if good else " ".join(w.upper() + "!!" if rng.random() < 0.7 else w + "%%" for w in t.split(" "))
             for good in labels for t in [sentence(rng, rng.randint(5, 90)).capitalize() + "."]]
    df, _ = documents(spark, [*texts, *odd_texts()])
    trees = quality.train_quality(df, label_table(spark, "quality", [int(x) for x in labels[:200]]))
    found = {r["doc_id"]: r for r in quality.score_quality(df, trees).collect()}
    assert np.mean([found[i]["predicted"] == labels[i] for i in range(200, 300)]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found.values())
    untaught = quality.train_quality(df, label_table(spark, "quality", [0]).limit(0))
    assert {r["score"] for r in quality.score_quality(df, untaught).collect()} == {0.5}


def test_toxicity_learns_pairs_of_terms(spark):
    """Made-up terms: `grolk` is harmless, and so is `vennish`; only both together are toxic."""
    rng = random.Random(3)
    texts, labels = [], []
    for i in range(1600):
        own = [w for w, present in (("grolk", i & 1), ("vennish", i & 2)) if present]
        words = sentence(rng, 30).split(" ") + own
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(int(len(own) == 2))
    df, _ = documents(spark, [*texts, *odd_texts()])
    machine = toxicity.train_toxicity(df, label_table(spark, "toxic", labels[:1200]))
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(df, machine, threshold=0.5).collect()}
    assert np.mean([found[i]["predicted"] == labels[i] for i in range(1200, 1600)]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untaught = toxicity.train_toxicity(df.limit(0), label_table(spark, "toxic", labels))
    assert {r["score"] for r in toxicity.score_toxicity(df, untaught).collect()} == {0.5}


def machine_terms(texts):
    """The distinct terms of each text."""
    return [np.unique(toxicity.hashed_terms(block)[1]) for text in texts for block in text_blocks([text])]


def test_toxicity_learns_terms_that_tell_only_in_pairs():
    """Made-up terms: texts are toxic if both or neither of two words are there, so neither shifts the average alone."""
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(1600):
        words = sentence(rng, 30).split(" ") + [w for w, there in (("grolk", i & 1), ("vennish", i & 2)) if there]
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(i % 4 in (0, 3))
    machine = toxicity.fit_machine(machine_terms(texts[:1200]), np.array(labels[:1200], float))
    score = np.concatenate([machine.probability(block) for block in text_blocks(texts[1200:])])
    assert np.mean((score >= 0.5) == labels[1200:]) > 0.95


def test_toxicity_equals_the_sum_over_all_pairs():
    rng = random.Random(7)
    texts = ["", *(sentence(rng, rng.randint(1, 40), "abc") for _ in range(200))]
    machine = toxicity.fit_machine(machine_terms(texts), np.array([i % 2 for i in range(len(texts))], float), min_deviations=0.5)
    assert len(machine.weights) > 20
    found = np.concatenate([machine.probability(block) for block in text_blocks(texts)])
    for terms, score in zip([[], *machine_terms(texts[1:])], found):
        rows = [machine.slot[t] for t in terms if machine.slot[t] >= 0]
        plain = machine.bias + sum(float(machine.weights[r]) for r in rows)
        for i, a in enumerate(rows):
            for b in rows[:i]:
                plain += sum(float(x) * float(y) for x, y in zip(machine.vectors[a], machine.vectors[b]))
        assert abs(score - 1 / (1 + math.exp(-plain))) < 1e-4


def test_repeated_documents_count_once(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 20) + " grolk" * (i % 2)) for i in range(60)]
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id bigint, quality int, toxic int")
    once, often = (spark.createDataFrame(r, "doc_id bigint, text string") for r in (rows, rows + rows[:1] * 40))
    trees, more_trees = (quality.train_quality(df, labels) for df in (once, often))
    assert trees.prior == more_trees.prior and (trees.leaf == more_trees.leaf).all()
    machine, more = (toxicity.train_toxicity(df, labels) for df in (once, often))
    assert machine.bias == more.bias and (machine.weights == more.weights).all()


def test_classifiers_learn_from_samples_of_one_size():
    assert toxicity.SAMPLE == quality.SAMPLE
