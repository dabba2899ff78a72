"""Near-duplicate documents by MinHash.

One permutation of a document's word shingles is cut into bins; each bin keeps
its least hash, and an empty bin borrows that of a bin drawn by hashing, so all
bins behave like independent minima. Documents that agree on all bins of a band
share a bucket. Within a bucket, a few centres are compared with the others: the
documents that share most buckets, which lie in the middle of their near copies.
This joins most of a group without comparing its pairs.

Where several components are left in a bucket, rare shingles settle the rest. The
smaller a partner is, the more of a document's shingles it may lack; if it may lack
k, it has one of the k + 1 rarest. This holds for both documents of a link, so only
those that share a shingle which is rare enough in both are compared, and the many
copies of a large group are not. A document with more shingles of its own than any partner may lack drops out.
Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.components import connected_components
from cardiolens.llm.stored import Store, PassingTables, stored
from cardiolens.llm.textblocks import SpanHashes, TextBlock, map_texts, mix, span_hashes, text_blocks, word_spans
from cardiolens.sources.tables import read_table

BANDS = 40
BAND_ROWS = 5
CENTRES = 4
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(block: TextBlock, words: int) -> list[np.ndarray]:
    """The distinct hashed shingles of every text, in ascending order. A text of
    fewer words has its whole sequence as one shingle, a text without words none."""
    codes = np.where((block.codes - np.uint32(65)) < 26, block.codes + np.uint32(32), block.codes)
    starts, ends = word_spans(codes)
    sequence = SpanHashes(span_hashes(codes, starts, ends))
    bounds = np.searchsorted(starts, np.append(block.starts, len(codes)))
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        first = np.arange(a, max(b - words + 1, min(a + 1, b)))
        out.append(np.unique(mix(sequence.of(first, np.minimum(first + words, b)))))
    return out


def minhash_bands(sets: list[np.ndarray], bands: int = BANDS, rows: int = BAND_ROWS) -> np.ndarray:
    """One key for every non-empty set and band; equal for sets that agree on all bins of the band."""
    bins, hashes = bands * rows, np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    least = np.full(len(sets) * bins, _EMPTY)
    np.minimum.at(least, owner * bins + (hashes % np.uint64(bins)).astype(np.int64), mix(hashes))
    full = least != _EMPTY
    empty, attempt = np.flatnonzero(~full), 0
    while len(empty):
        attempt += 1
        own = empty % bins
        drawn = empty - own + (mix(own * 1_000_003 + attempt) % np.uint64(bins)).astype(np.int64)
        found = full[drawn]
        least[empty[found]] = least[drawn[found]]
        empty = empty[~found]
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
    for row in np.moveaxis(least.reshape(len(sets), bands, rows), 2, 0):
        keys = mix(keys * np.uint64(31) + row)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, words: int, bands: int, rows: int, id_col: str, text_col: str) -> DataFrame:
    """Size, two digests of the whole set, and band keys of every document."""

    def compute(texts: list) -> dict[str, object]:
        out: dict[str, list] = {"n_shingles": [], "low": [], "high": [], "bands": []}
        for block in text_blocks(texts):
            sets = shingle_sets(block, words)
            keys = iter(minhash_bands([s for s in sets if len(s)], bands, rows) if any(map(len, sets)) else [])
            for s in sets:
                out["n_shingles"].append(len(s))
                out["low"].append(mix(s).sum(dtype=np.uint64).view(np.int64))
                out["high"].append(mix(~s).sum(dtype=np.uint64).view(np.int64))
                out["bands"].append(next(keys) if len(s) else np.zeros(0, np.int64))
        return out

    return map_texts(docs, "n_shingles bigint, low bigint, high bigint, bands array<bigint>", compute, id_col, text_col)


def _buckets(classes: DataFrame, store: Store) -> DataFrame:
    """Members of every shared bucket. Documents weigh as much as the buckets they are in have members."""
    banded = classes.select("doc", "n_shingles", F.explode("bands").alias("key"))
    shared = store(banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"))
    members = store(banded.join(shared, "key"))
    weight = store(members.groupBy("doc").agg(F.sum("size").alias("weight")))
    return store(members.join(weight, "doc"))


def _shingles(docs: DataFrame, members: DataFrame, words: int, id_col: str, text_col: str, store: Store) -> DataFrame:
    """The shingle set of every document that shares a bucket."""

    def compute(texts: list) -> dict[str, object]:
        sets = [s.view(np.int64) for block in text_blocks(texts) for s in shingle_sets(block, words)]
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        return {"shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *sets])))}

    needed = store(members.select("doc").distinct())
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).join(needed, "doc", "left_semi")
    return store(map_texts(texts, "shingles array<bigint>", compute, "doc").dropDuplicates(["doc"]))


def _centres(members: DataFrame, centres: int, store: Store) -> DataFrame:
    """The heaviest members of every bucket."""
    best = Window.partitionBy("key").orderBy(F.desc("weight"), "doc")
    return store(members.withColumn("place", F.row_number().over(best)).where(F.col("place") <= centres)
                 .groupBy("key").agg(F.collect_list(F.struct("doc", "n_shingles")).alias("centres")))


def _candidate_pairs(members: DataFrame, chosen: DataFrame, percent: int) -> DataFrame:
    """Pairs of a bucket's centres with its members, but for those whose sizes alone rule out a link."""

    def possible(centre: Column) -> Column:
        smaller, larger = F.least("n_shingles", centre["n_shingles"]), F.greatest("n_shingles", centre["n_shingles"])
        return (centre["doc"] != F.col("doc")) & (100 * smaller >= percent * larger)

    pairs = members.join(chosen, "key").select("doc", F.explode(F.filter("centres", possible)).alias("centre"))
    return pairs.select(F.greatest("doc", "centre.doc").alias("a"), F.least("doc", "centre.doc").alias("b")).distinct()


def _confirmed(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("a_set")), "a")
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("b_set")), "b"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.where(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _apart(members: DataFrame, groups: DataFrame, store: Store) -> DataFrame:
    """Members of buckets that hold several components; with the largest of them and the number of members outside it."""
    rest = store(members.select("key", "doc", "n_shingles", "weight").join(groups.withColumnRenamed("node", "doc"), "doc", "left")
                 .withColumn("component", F.coalesce("component", "doc")))
    parts = rest.groupBy("key", "component").agg(F.count("*").alias("n"))
    homes = parts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size"))
    homes = store(homes.select("key", F.col("most.component").alias("home"), (F.col("size") - F.col("most.n")).alias("outside"))
                  .where("outside > 0"))
    return store(rest.join(homes, "key"))


def _not_centres(members: DataFrame, chosen: DataFrame) -> DataFrame:
    """Members that were not compared with their whole bucket yet."""
    was_centre = F.exists("centres", lambda centre: centre["doc"] == F.col("doc"))
    return members.join(chosen, "key").where(~was_centre)


def _rare_shingle_pairs(members: DataFrame, sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Pairs of documents in different components that may still be linked, from buckets that hold several.

    A document of x shingles and a partner of y have at least `percent` / (100 +
    `percent`) of x + y in common. With the smallest y in its buckets this tells
    how many of its shingles a partner may lack at most: its `spare` ones.
    """
    sizes = members.select("key", "n_shingles").distinct().withColumn("partner", F.expr(
        "min(n_shingles) over (partition by key order by ln(n_shingles) "
        f"range between {1e-9 - math.log(percent / 100)!r}D preceding and current row)"))
    common = F.ceil(percent * (F.col("n_shingles") + F.min("partner")) / (100 + percent))
    apart = F.max(~F.col("component").eqNullSafe(F.col("home")))
    waiting = store(members.join(sizes, ["key", "n_shingles"]).groupBy("doc", "n_shingles", "component").agg(
        apart.alias("apart"), (F.col("n_shingles") - common).alias("spare")))

    held = store(sets.join(waiting.select("doc"), "doc").select("doc", F.explode("shingles").alias("shingle")))
    counts = store(held.groupBy("shingle").agg(F.count("*").alias("times"), F.min("doc").alias("doc")))
    alone = counts.where("times = 1").groupBy("doc").agg(F.count("*").alias("alone"))
    waiting = store(waiting.join(alone, "doc", "left").withColumn("alone", F.coalesce("alone", F.lit(0))).where("alone <= spare"))

    # All documents rank shingles alike, so the first one that two linked documents share is among the rarest of both.
    # `reach` is the largest partner with which a document may have nothing in common before this shingle.
    rarest = Window.partitionBy("doc").orderBy("times", "shingle")
    reach = (F.col("n_shingles") + 1 - F.col("place")) * (100 + percent) / percent - F.col("n_shingles")
    rare = store(held.join(waiting, "doc").join(counts.where("times > 1").select("shingle", "times"), "shingle")
                 .withColumn("place", F.col("alone") + F.row_number().over(rarest)).withColumn("reach", F.floor(reach + 1e-6))
                 .where(100 * F.col("reach") >= percent * F.col("n_shingles"))
                 .select("shingle", "reach", "doc", "n_shingles", "component", "apart", (F.col("n_shingles") - F.col("alone")).alias("common")))
    one = rare.where("apart").select("shingle", *(F.col(c).alias(f"a_{c}") for c in rare.columns[1:]))
    fitting = (F.col("n_shingles") <= F.col("a_reach")) & (F.col("a_n_shingles") <= F.col("reach"))
    sized = store(one.join(rare.select("shingle", "n_shingles", "reach").distinct(), "shingle").where(fitting))
    enough = (100 + percent) * F.least("a_common", "common") >= percent * (F.col("a_n_shingles") + F.col("n_shingles"))
    once = ~F.col("apart") | (F.col("a_doc") > F.col("doc"))
    return sized.join(rare, ["shingle", "n_shingles", "reach"]).where(
        enough & once & (F.col("component") != F.col("a_component"))).select(
        F.greatest("a_doc", "doc").alias("a"), F.least("a_doc", "doc").alias("b")).distinct()


def _linked_groups(docs: DataFrame, classes: DataFrame, words: int, percent: int, centres: int, id_col: str,
                   text_col: str, store: Store) -> DataFrame:
    """Components over all links between documents that share a bucket, as `connected_components` returns them.

    A pair is left out only when other links have joined its documents already or
    its shingles rule out a link.
    """
    members = _buckets(classes, store)
    sets = _shingles(docs, members, words, id_col, text_col, store)
    chosen = _centres(members, centres, store)
    tried = store(_candidate_pairs(members, chosen, percent))
    groups = connected_components(store(_confirmed(sets, tried, percent)), store)
    members = _apart(_not_centres(members.where(F.col("size") > centres + 1), chosen), groups, store)
    if members.isEmpty():
        return groups
    pairs = store(_rare_shingle_pairs(members, sets, percent, store).join(tried, ["a", "b"], "left_anti"))
    links = store(_confirmed(sets, pairs, percent))
    return groups if links.isEmpty() else connected_components(links.union(groups), store)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS,
                    centres: int = CENTRES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of `words`-word shingles have a Jaccard similarity of at least `percent`.

    Words are runs without white space, with A-Z lower-cased. Returns the id,
    `n_shingles`, `component_id` (the smallest id reachable over links, itself
    included) and `kept` (whether that is the document's own id) for every row.

    With 40 bands of 5 bins, two documents at the limit share no bucket once in
    ten million pairs. Documents with equal sets are one node of the graph.
    Texts that are null or without words have no shingles and stay alone. Ids
    should be unique: rows repeated under one id are judged alike, and of
    different texts under one id any may stand for it. A row without an id
    joins its group but can't name it, and is kept only if nothing else is there.
    """
    sketches = stored(_sketches(docs, words, bands, band_rows, id_col, text_col).withColumnRenamed(id_col, "doc"))
    same = ["low", "high", "n_shingles"]
    # Equal sets have equal bands, so any row's bands will do.
    named = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc").alias("doc"), F.first("bands").alias("bands"))
    classes = stored(named)
    with PassingTables(docs.sparkSession) as store:
        groups = _linked_groups(docs, classes.where("doc is not null"), words, percent, centres, id_col, text_col, store)
        labelled = stored(classes.select(*same, "doc").join(groups, F.col("doc") == F.col("node"), "left")
                          .select(*same, F.coalesce("component", "doc").alias("component_id")))
    return sketches.select("doc", *same).join(labelled, same, "left").select(
        F.col("doc").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("doc").eqNullSafe(F.col("component_id"))).otherwise(True).alias("kept"))


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates over the whole documents table, on four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
