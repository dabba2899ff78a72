"""Collocations, against counting every phrase in plain Python."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cardiolens.llm import phrases
from tests.llm.samples import LOWER, documents, odd_texts


def expected(rows, min_count, top):
    total, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if " " in p and a >= min_count}
        covered = {" ".join(w[i:j]) for p, a in frequent.items() for w in [p.split(" ")] for i in range(len(w))
                   for j in range(i + 2, len(w) + 1) if j - i < len(w) and 100 * a >= 80 * own[" ".join(w[i:j])]}
        ranked = []
        for p, a in frequent.items():
            w = p.split(" ")
            cuts = [(own[" ".join(w[:k])], own[" ".join(w[k:])]) for k in range(1, len(w))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            if p not in covered:
                ranked.append((-score, -a, p.encode(), p, a, left, right, total[lang], score))
        out += [(lang, i, *r[3:]) for i, r in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("shards,top", [(1, 2000), (2, 2000), (3, 7)])
def test_collocations_equal_plain_counts(spark, shards, top):
    """Some words mostly occur in fixed phrases; others are frequent in one language or at the end of the scans only."""
    rng = random.Random(shards)
    fixed = ["out of the blue", "New York", "état d'urgence", "a a a a a", "the end"]
    texts = [" ".join(rng.choice([*fixed, "the", "of", "blue", "and,", "x.\ty", "état", f"w{rng.randint(0, 60)}"]) for _ in range(60)) for _ in range(60)]
    df, rows = documents(spark, [*odd_texts()[:-1], *texts], langs=["en", "fr", None])
    found = phrases.collocations(df, min_count=5, shards=shards, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, top)


def test_scan_passes_on_ranges_not_phrases(spark):
    """However many phrases a scan meets, Spark moves a row for each range of hashes, and their numbers stay exact."""
    words = np.repeat(np.arange(1, 5001, dtype=np.uint64) << np.uint64(50), 2)
    streams = spark.createDataFrame([(0, words.tobytes())], "shard int, words binary").coalesce(1)
    none = np.zeros(1 << 17, np.uint8)
    rows = phrases._count_scan(streams, none, none, scan=0, first_cycle=True, longest=4, range_bits=5).collect()
    assert len(rows) <= 32
    assert sum(len(r["keys"]) // 8 for r in rows) == 5000
    assert {n for r in rows for n in np.frombuffer(r["n"], np.int64).tolist()} == {2}


def test_no_documents(spark):
    df, _ = documents(spark, ["some words"])
    assert phrases.collocations(df.limit(0)).count() == 0
    assert phrases.collocations(df).count() == 0


def test_naming_passes_on_ranges_not_a_row_for_each_phrase(spark):
    text = " ".join(f"w{i}" for i in range(4000))
    df = spark.createDataFrame([("en", text)] * 2, "lang string, text string").coalesce(1)
    named = phrases._phrases_by_range(df, np.full(1 << 17, 255, np.uint8), 4)
    assert named.count() <= (1 << phrases._NAME_BITS) + 2
    assert phrases.phrase_counts(df, min_count=2).count() == 4000 + 3999 + 3998 + 3997 + 1


def test_sorted_hashes_pack_smaller_and_come_back():
    """Close hashes, as in one range of many, differ in their lower bytes only."""
    keys = np.unique(np.random.default_rng(5).integers(1 << 59, 1 << 60, 20_000, np.uint64))
    packed = phrases._packed(keys)
    assert (phrases._unpacked(packed) == keys).all()
    assert len(pa.compress(packed, "lz4_raw", asbytes=True)) < 0.8 * len(pa.compress(keys.tobytes(), "lz4_raw", asbytes=True))
    assert len(phrases._unpacked(phrases._packed(keys[:0]))) == 0
