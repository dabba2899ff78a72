"""Small document tables, made up for the tests, and plain versions of what the operators compute."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Names that operators use for columns of their own.
CLASHING = ["id", "doc", "row", "key", "rank", "size", "score", "kept", "n_lines", "bands", "low", "high", "length", "ids"]
SPACES = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sentence(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def odd_texts():
    """Null, empty and blank texts, one very long text, and unusual characters."""
    rng = random.Random(3)
    return [None, "", " ", "\n\n\t", "a", "Ünï cöde text \U0001f44d…", "x" * 5000, "\n".join(sentence(rng, 9) for _ in range(9000))]


def near_copies(seed=1, groups=12, copies=5, length=60):
    """Groups of texts that differ in a word or two, and some exact copies."""
    rng = random.Random(seed)
    out = []
    for _ in range(groups):
        base = sentence(rng, length).split(" ")
        out.append(" ".join(base))
        for _ in range(copies):
            changed = list(base)
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(length)] = sentence(rng, 1)
            out.append(" ".join(changed))
    return out


def documents(spark, texts, first=0, clashing=True, langs=None):
    """A documents table in which the first and last rows are repeated and one row has no id."""
    rows = [(first + i, text, (langs or ["en"])[i % len(langs or ["en"])], "web", len(text or "")) for i, text in enumerate(texts)]
    if rows:
        rows += [rows[0], rows[-1], (None, "no id but some words here", None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    if clashing:
        for name in CLASHING:
            df = df.selectExpr("*", f"'other' AS `{name}`")
    return df, rows
