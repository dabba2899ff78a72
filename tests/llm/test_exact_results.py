"""Operators with exactly defined results, against plain Python over small and odd rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from cardiolens.llm import byte_bpe, exact_dedup, line_dedup, near_dedup, packing, pretokens, repetition, url_rules
from tests.llm.samples import LOWER, SPACES, documents, near_copies, odd_texts, sentence, words_of


def by_id(df):
    found = collections.defaultdict(list)
    for row in df.collect():
        found[row["doc_id"]].append(row)
    return found


def test_repetition_counts(spark):
    rng = random.Random(5)
    repeated = sentence(rng, 12)
    texts = [*odd_texts(), sentence(rng, 80), (repeated + " ") * 9, f"{repeated}\n{sentence(rng, 60)}\n{repeated}\n\n\n#$ <b>"]
    df, rows = documents(spark, texts)
    found = by_id(repetition.repetition_rules(df))
    assert sum(map(len, found.values())) == len(rows)
    for doc_id, text, *_ in rows:
        words = words_of(text)
        windows = collections.Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        for row in found[doc_id]:
            assert row["n_words"] == len(words)
            assert row["word_chars"] == sum(map(len, words))
            assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
            assert row["n_dup_lines"] == len(lines) - len(set(lines))
            assert row["n_repeat_words"] == len(inside)
            assert row["base_failed"] == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
            assert not (row["base_failed"] and row["kept"])
    assert found[len(odd_texts())][0]["kept"]  # ordinary text stays
    assert repetition.repetition_rules(df.limit(0)).count() == 0


def test_repetition_measures_characters_in_repeated_windows(spark):
    """Five words that come twice among others: the second copy's characters count, the first's don't."""
    rng = random.Random(9)
    phrase = "one two three four five"
    df, _ = documents(spark, [f"{sentence(rng, 40)} {phrase} {sentence(rng, 40)} {phrase} {sentence(rng, 40)}"])
    row = repetition.repetition_rules(df).where("doc_id = 0").first()
    assert (row["dup_chars_5"], row["dup_chars_6"]) == (19, 0)


def test_exact_duplicates(spark):
    base = near_copies(copies=1)
    texts = [*odd_texts(), *base, *(" " + t.replace(" ", "\n", 1) for t in base), *["copied text"] * 40]
    df, rows = documents(spark, texts)
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(f"[{SPACES}]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    found = exact_dedup.exact_duplicates(df).collect()
    assert len(found) == len(rows)
    kept = collections.Counter(row["text_sha256"] for row in found if row["kept"])
    assert set(kept.values()) == {1} and len(kept) == len(groups)
    expected = {hashlib.sha256(text.encode()).hexdigest(): (min(group)[2], len(group)) for text, group in groups.items()}
    assert all((row["keep_id"], row["group_size"]) == expected[row["text_sha256"]] for row in found)
    assert exact_dedup.exact_duplicates(df.limit(0)).count() == 0


def url_verdict(url, rules):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(LOWER), match[2]) if match else ("", "")
    fitting = [(len(h + p), len(h), v == "block", h + p, v) for v, h, p in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_url_rules(spark):
    rules = [*url_rules.DEFAULT_RULES, ("block", "deep.example.net", "/en/a/b"), ("allow", "io", ""), ("block", "x.io", "/p/")]
    urls = [None, "", "no scheme", "http://", "https://EXAMPLE.net/en/a?x=/de/", "http://a.b.example.net/en", "http://net/en/#x",
            "ftp://deep.example.net/en/a/bc/d", "http://deep.example.net/en/a/c", "http://example.com/de/1", "http://notexample.com/de/1",
            "http://m.site.org/fr/", "http://site.org/FR/", "http://io", "http://x.io/p", "http://x.io/p/", "http://a.net",
            "http://.net/", "http://a..net//en/", "http://x.io/" + "p/" * 3000, "http://" + "a." * 500 + "net/", "http://a.net/\n/://b"] * 2
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, urls[4])], "page_id bigint, url string").selectExpr("*", "'x' AS host", "'y' AS rule")
    table = spark.createDataFrame([*rules, rules[0], (None, None, None)], "verdict string, host string, path string")
    found = url_rules.judge_urls(pages, table).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        assert tuple(row)[1:] == url_verdict(urls[4 if row["page_id"] is None else row["page_id"]], rules)
    assert {r["verdict"] for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}
    assert url_rules.judge_urls(pages.limit(0), table).count() == 0


def test_common_lines(spark):
    rng = random.Random(2)
    shared = [sentence(rng, 8) for _ in range(12)] + ["short", "  " + "exactly twenty chars"[:20], "Été avec des amis à la mer"]
    texts = [*odd_texts()]
    for _ in range(60):
        lines = rng.choices(shared, k=rng.randint(0, 5)) + [sentence(rng, 9) for _ in range(rng.randint(0, 3))]
        rng.shuffle(lines)
        texts.append("\n".join(line.upper() if rng.random() < 0.2 else line + " \r" * (rng.random() < 0.2) for line in lines))
    df, rows = documents(spark, texts)

    def key(line):
        return line.strip(SPACES).translate(LOWER)

    holders = collections.defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None and len(key(line)) >= 20:
                holders[key(line)].add(doc_id)
    for batches in (1, 4):
        result = line_dedup.drop_common_lines(df, batches=batches)
        assert set(df.columns) | {"n_dropped"} == set(result.columns)
        found = by_id(result)
        for doc_id, text, *_ in rows:
            lines = (text or "").split("\n")
            kept = [x for x in lines if doc_id is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == doc_id]
            for row in found[doc_id]:
                assert (row["n_lines"], row["n_dropped"], row["text"]) == (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert line_dedup.drop_common_lines(df.limit(0)).count() == 0


def similar_groups(rows, size):
    sets = {}
    for doc_id, text in rows:
        words = words_of((text or "").translate(LOWER))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    lowest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return sets, lowest


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates(spark, size):
    texts = [*odd_texts(), *near_copies(), "one two", "One  TWO", "one", "w1 w2 w3 w4 w5 w6 w7", "w1 w2 w3 w4 w5 w6 w7 w8"]
    df, rows = documents(spark, texts, first=10)
    found = by_id(near_dedup.near_duplicates(df, words=size))
    sets, lowest = similar_groups([r[:2] for r in rows if r[0] is not None], size)
    assert sum(map(len, found.values())) == len(rows)
    for doc_id in sets:
        for row in found[doc_id]:
            assert (row["n_shingles"], row["component_id"], row["kept"]) == (
                len(sets[doc_id]), lowest[doc_id], lowest[doc_id] == doc_id)
    assert near_dedup.near_duplicates(df.limit(0)).count() == 0


def test_near_duplicates_of_one_large_group(spark):
    """Hundreds of copies of one text with a changed word each are linked through that text alone."""
    rng = random.Random(8)
    base = sentence(rng, 60).split(" ")
    texts = [" ".join(base)]
    for i in range(300):
        changed = list(base)
        changed[rng.randrange(4, 56)] = f"word{i}"
        texts.append(" ".join(changed))
    df, rows = documents(spark, texts)
    assert near_dedup.near_duplicates(df, words=4).where("component_id = 0").count() == len(rows) - 1


def test_near_duplicates_of_a_large_group_without_its_original(spark):
    """The last three texts are similar to each other only, but every bucket they share has many heavier members."""
    rng = random.Random(0)
    base = sentence(rng, 203).split(" ")
    texts = []
    for group in range(12):
        middle = sentence(rng, 19).split(" ")
        for i in range(8):
            changed = [*base[:90], *middle, *base[109:]]
            changed[-(i % 2)] = f"word{group}x{i}"
            texts.append(" ".join(changed))
    texts += [" ".join([*base[:90], *sentence(rng, 19).split(" "), *base[109:]]) for _ in range(3)]
    df, rows = documents(spark, texts)
    _, lowest = similar_groups([r[:2] for r in rows if r[0] is not None], 4)
    found = by_id(near_dedup.near_duplicates(df, words=4))
    assert lowest[len(texts) - 1] == len(texts) - 3
    assert {i: found[i][0]["component_id"] for i in lowest} == lowest


def test_near_duplicates_of_a_large_group_half_linked(spark):
    """Copies of a text that is not there, about half of them too different from those in the middle; sizes differ as words are left out."""
    rng = random.Random(5)
    base, texts = sentence(rng, 120, "abcdefghijklmnop").split(" "), []
    for _ in range(500):
        changed = list(base)
        for _ in range(rng.randint(1, 6)):
            changed[rng.randrange(len(changed))] = rng.choice(["", "", *(f"new{i}" for i in range(12))])
        texts.append(" ".join(changed[:rng.choice([120, 120, 110, 100])]))
    df, rows = documents(spark, texts)
    _, lowest = similar_groups([r[:2] for r in rows if r[0] is not None], 4)
    found = by_id(near_dedup.near_duplicates(df, words=4))
    assert {i: found[i][0]["component_id"] for i in lowest} == lowest


#: Two words of 2,048 letters that many polynomial hashes can't tell apart.
TWINS = ["".join("ab"[(i.bit_count() + start) % 2] for i in range(2048)) for start in (0, 1)]


def test_words_of_two_letters_keep_their_own_ids(spark):
    from tokenizers import Tokenizer

    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    df = spark.createDataFrame(list(enumerate([" ".join(TWINS), "\n".join(TWINS), *TWINS])), "doc_id bigint, text string").coalesce(1)
    encoded = byte_bpe.encode(df, vocabulary(), decoded=True).join(df, "doc_id")
    assert all(bytes(r["decoded"]).decode() == r["text"] for r in encoded.collect())
    pieces = packing.pack_documents(df).where("doc_id > 1 and piece = 0").collect()
    for row in pieces:
        ids = [*known.encode(TWINS[row["doc_id"] - 2], add_special_tokens=False).ids, 2][:row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
    lines = spark.createDataFrame([(i, TWINS[i % 2]) for i in range(6)], "doc_id bigint, text string")
    kept = line_dedup.drop_common_lines(lines).where("text <> ''").collect()
    assert sorted(r["text"] for r in kept) == sorted(TWINS)


def vocabulary():
    return byte_bpe.BytePairVocabulary.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    ranks = vocabulary()
    known = tiktoken.Encoding("own", pat_str=pretokens.PATTERN, mergeable_ranks=ranks.ranks, special_tokens={})
    rng = random.Random(4)
    parts = ["a", "the", "'s", "'re", "'", "'LL", " ", "  ", "\n", "\t", " ", "　", "7", "½", "!", "…", "ß", "中文",
             "\U0001f44d", "​", "\x1c", "\x85", "don't", " 'tis", "<|endoftext|>", "́", "straightforwardness"]
    texts = [*odd_texts(), *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(1500))]
    df, rows = documents(spark, texts)
    encoded = byte_bpe.encode(df, ranks)
    found = by_id(encoded.withColumn("bytes", byte_bpe.decode(encoded["ids"], ranks)))
    for doc_id, text, *_ in rows:
        for row in found[doc_id]:
            assert row["ids"] == known.encode_ordinary(text or "")
            assert bytes(row["bytes"]) == (text or "").encode()
    assert byte_bpe.encode(df.limit(0), ranks, decoded=True).count() == 0


def test_perfect_hash_is_one_to_one():
    for size in (0, 1, 2, 7, 3000):
        keys = np.unique(np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64))
        assert sorted(byte_bpe.PerfectHash.of(keys).slots(keys).tolist()) == list(range(len(keys)))


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    rng = random.Random(6)
    texts = [*odd_texts(), *(sentence(rng, rng.randint(1, 400)) for _ in range(150))]
    df, rows = documents(spark, texts)
    found = packing.pack_documents(df).collect()
    ids = {doc_id: [*known.encode(text or "", add_special_tokens=False).ids, 2] for doc_id, text, *_ in rows}
    pieces = collections.defaultdict(list)
    for row in found:
        own = ids[row["doc_id"]][row["start"]:row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(np.array(own, "<u4").tobytes())
        assert row["length"] == 1024 or row["piece"] == 0
        pieces[row["doc_id"]].append((row["piece"], row["start"], row["length"]))
    copies = collections.Counter(r[0] for r in rows)
    for doc_id, own in pieces.items():
        distinct = sorted(set(own))
        assert len(own) == copies[doc_id] * len(distinct)
        assert [p for p, *_ in distinct] == list(range(len(distinct)))
        assert [s for _, s, _ in distinct] == [sum(n for *_, n in distinct[:i]) for i in range(len(distinct))]
        assert sum(n for *_, n in distinct) == len(ids[doc_id])
    sequences = collections.defaultdict(list)
    for row in found:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 1024
    assert len(sequences) <= 1.02 * sum(row["length"] for row in found) / 1024 + 1
    assert packing.pack_documents(df.limit(0)).count() == 0


@pytest.mark.parametrize("counts", [{}, {1024: 3}, {1: 5000}, {600: 10}, {600: 10, 424: 7, 200: 9}, {341: 6, 342: 3}])
def test_packing_plan_fits(counts):
    lengths = np.bincount(np.repeat(list(counts), list(counts.values())).astype(int), minlength=1025) if counts else np.zeros(1025, int)
    plan = packing.plan_packing(lengths)
    total = int((lengths * np.arange(1025)).sum())
    assert -(-total // 1024) <= plan.sequences <= max(sum(counts.values()), 0)
    if counts == {600: 10, 424: 7, 200: 9}:
        assert plan.sequences == 11  # seven exact pairs, three of 600 + 200 + 200, and one for the last three
