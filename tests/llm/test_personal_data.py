"""Personal data, against the plain patterns and exhaustive sums. All names and numbers are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np

from cardiolens.llm import personal_data as pii
from tests.llm.samples import documents, odd_texts, sentence

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in match[0].split(".")) or kind == 2 and 16 <= len(digits) <= 19 and luhn
                    or kind == 3 and 8 <= len(digits) <= 15):
                out.append((kind, *match.span()))
    return out


def test_patterns_equal_plain_ones():
    rng = random.Random(1)
    parts = ["a.b", "@", "x-y", ".", "..", "+", "1", "25", "255", "256", "0001", " ", "-", "(", ")", "4111111111111111", "4111 1111 1111 1112", "é", "\n", "@a.b", "+1 (988) 555-2485"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert pii.pattern_spans(text)[0] == plain_spans(text), text


def test_messages_equal_sums_over_all_labels():
    rng = np.random.default_rng(2)
    unary, edges = rng.normal(size=(5, 3)), np.array([[0, 1], [1, 2], [1, 3], [3, 4]])
    pair = rng.normal(size=(4, 3, 3))
    total = np.zeros((5, 3))
    for labels in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(unary[i, y] for i, y in enumerate(labels)) + sum(pair[e, labels[a], labels[b]] for e, (a, b) in enumerate(edges)))
        total[range(5), labels] += weight
    assert np.allclose(pii.pass_messages(unary, edges, pair, rounds=60), total / total.sum(axis=1, keepdims=True), atol=1e-6)


def test_part_of_a_number_is_found_where_the_whole_is_in_the_text(spark):
    rng = random.Random(3)
    number = lambda: f"555-{rng.randint(1000, 9999)}"
    texts = [f"{sentence(rng, 20)} +1 (415) {number()} {sentence(rng, 9)} version {rng.randint(1, 9)}.0 {sentence(rng, 5)}" for _ in range(200)]
    texts += [f"{sentence(rng, 9)} ann{i}@mail.example.com {sentence(rng, 9)} 10.2.3.{i}" for i in range(100)]
    texts += [f"{sentence(rng, 9)} room {rng.randint(100, 999)} {sentence(rng, 9)}" for _ in range(100)]
    repeated = "call +1 (415) 555-2671 today, or else 555-2671."
    df, rows = documents(spark, [repeated, "in room 555 or 556", *odd_texts(), *texts])
    model = pii.train_personal_data(df)
    found = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(df, model).collect()}
    assert [(s["kind"], repeated[s["start"]:s["end"]], s["by_pattern"]) for s in found[0]] == [
        ("phone", "+1 (415) 555-2671", True), ("phone", "555-2671", False)]
    assert found[1] == []
    for doc_id, text, *_ in rows:
        own = [(pii.KINDS.index(s["kind"]), s["start"], s["end"]) for s in found[doc_id] if s["by_pattern"]]
        assert own == plain_spans(text or "")
        assert doc_id == 0 or len(own) == len(found[doc_id])


def test_no_documents(spark):
    df, _ = documents(spark, ["call +1 (415) 555-2671"])
    untaught = pii.train_personal_data(df.limit(0))
    assert pii.find_personal_data(df.limit(0), untaught).count() == 0
    assert all(s["by_pattern"] for r in pii.find_personal_data(df, untaught).collect() for s in r["spans"])


def test_counts_and_digests_of_a_table(spark, scratch):
    df, rows = documents(spark, ["call +1 (415) 555-2671 or a.b@mail.example.com, a@b.example", None, "10.0.0.1"])
    df.write.parquet(f"{scratch}/documents.parquet")
    for row in pii.documents_personal_data(spark, scratch).collect():
        own = plain_spans(next(t for i, t, *_ in rows if i == row["doc_id"]) or "")
        assert [row[f"n_{kind}"] for kind in pii.KINDS] == [sum(k == i for k, *_ in own) for i in range(4)]
        listed = ",".join(f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in own)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest() and row["spans"].startswith(listed[:5])
