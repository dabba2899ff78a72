"""Spelling variants, against comparing all pairs of words."""

import random

import pytest

from cardiolens.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    forms = {w: v if v and counts[v] >= 10 * counts[w] else None for w, v in best.items()}
    out = {}
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, counts[w], len(near[w]), counts[forms[w]] if forms[w] else None)
    return out


@pytest.mark.parametrize("list_words,list_chars", [(1000, 64), (3, 64), (1000, 4)])
def test_variants_equal_those_of_all_pairs(spark, list_words, list_chars):
    """Words of few letters have many neighbours and runs of one letter, which can be deleted in several places."""
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 7))): 10 ** rng.randint(0, 4) for _ in range(400)}
    counts |= {"straße": 900, "strase": 4, "strasse": 70, "x" * 300: 5, "x" * 299: 80, "x" * 150 + "y" + "x" * 149: 1}
    words = spark.createDataFrame([*counts.items(), (None, 4)], "word string, n bigint").selectExpr("*", "1 AS size", "'z' AS outside")
    found = spelling.spelling_variants(words, list_words=list_words, list_chars=list_chars).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == expected(counts) and len(found) == len(counts)


def test_words_of_whole_texts(spark):
    texts = [None, "", "Straße STRASSEN straßen", "straßen,straßen\nÀÉÎÕÜßà àéîõüßà ÀÉÎÕÜßà", "short short", "x1234567 seven77seven" * 2, "longest " * 9000]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    found = {r["word"]: r["n"] for r in spelling.word_counts(docs).collect()}
    assert found == {"straßen": 3, "ÀÉÎÕÜßà": 2, "longest": 9000}
    assert spelling.text_spelling_variants(docs.limit(0)).count() == 0
