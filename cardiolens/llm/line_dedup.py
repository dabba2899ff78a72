"""Lines that many documents share, kept in one document only.

Hashes of lines live in sorted runs. Documents arrive in batches, those with the
largest ids first; each batch is joined with the runs to leave out lines that
are settled already, and the rest becomes a run of its own. When a level holds
several runs they are merged into one of the next level, so every hash is
rewritten a number of times that grows only with the logarithm of the batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cardiolens.llm.stored import stored
from cardiolens.llm.textblocks import is_space, map_texts, span_hashes, text_blocks
from cardiolens.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
BATCHES = 4
RUNS_PER_LEVEL = 2


class LineRuns:
    """Levels of sorted runs: line hash, number of documents, and the document that keeps the line."""

    def __init__(self, min_documents: int, runs_per_level: int = RUNS_PER_LEVEL):
        self._min_documents, self._runs_per_level = min_documents, runs_per_level
        self._levels: list[list[DataFrame]] = [[]]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (`low`, `high`, `doc`) rows, whose documents have smaller ids than those before.

        Lines that a merged run shows in enough documents already need no more
        counting, and their keeper is final: they are left out.
        """
        own = lines.distinct().groupBy("low", "high").agg(F.count("*").alias("documents"), F.max("doc").alias("keeper"))
        for level in self._levels[1:]:
            for run in level:
                own = own.join(run.where(F.col("documents") >= self._min_documents), ["low", "high"], "left_anti")
        self._levels[0].append(stored(own.sortWithinPartitions("low", "high")))
        for depth, level in enumerate(self._levels):
            if len(level) >= self._runs_per_level:
                if depth + 1 == len(self._levels):
                    self._levels.append([])
                self._levels[depth + 1].append(stored(self._merged(level)))
                level.clear()

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return (rows.groupBy("low", "high").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))
                .sortWithinPartitions("low", "high"))

    def common(self) -> DataFrame:
        """Lines found in enough documents, with the document that keeps them."""
        runs = [run for level in self._levels for run in level]
        merged = runs[0] if len(runs) == 1 else self._merged(runs)
        return stored(merged.where(F.col("documents") >= self._min_documents).select("low", "high", "keeper"))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number and 128-bit hash (`low`, `high`) of every line with a key of at least `min_chars` characters.

    A line's key is the line without white space at both ends and with A-Z lower-cased.
    """

    def compute(texts: list) -> dict[str, object]:
        numbers, lows, highs, bounds = [], [], [], [np.zeros(1, np.int64)]
        for block in text_blocks(texts):
            codes = np.where((block.codes - np.uint32(65)) < 26, block.codes + np.uint32(32), block.codes)
            ends = np.flatnonzero(codes == 10)
            starts = np.concatenate([[0], ends[:-1] + 1])
            owner = block.owner(starts)
            number = np.arange(len(starts)) - np.searchsorted(owner, owner)
            solid = np.append(np.flatnonzero(~is_space(codes)), len(codes))
            first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
            worded = last >= first
            starts, ends, owner, number = solid[first[worded]], solid[last[worded]] + 1, owner[worded], number[worded]
            long = ends - starts >= min_chars
            starts, ends, owner = starts[long], ends[long], owner[long]
            numbers.append(number[long])
            lows.append(span_hashes(codes, starts, ends).view(np.int64))
            highs.append(span_hashes(codes, starts, ends, seed=1).view(np.int64))
            bounds.append(np.cumsum(np.bincount(owner, minlength=len(block))) + bounds[-1][-1])
        if not numbers:
            return {"lines": []}
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (numbers, lows, highs)], ["line", "low", "high"])
        return {"lines": pa.ListArray.from_arrays(pa.array(np.concatenate(bounds), pa.int32()), found)}

    found = map_texts(docs, "lines array<struct<line: bigint, low: bigint, high: bigint>>", compute, id_col, text_col)
    return found.select(id_col, F.inline("lines"))


@F.arrow_udf(StringType())
def without_lines(text: pa.Array, dropped: pa.Array) -> pa.Array:
    """The text without the lines of the given numbers; null counts as empty."""
    out = []
    for whole, numbers in zip(text.to_pylist(), dropped.to_pylist()):
        whole = whole or ""
        if numbers:
            gone = set(numbers)
            whole = "\n".join(line for i, line in enumerate(whole.split("\n")) if i not in gone)
        out.append(whole)
    return pa.array(out, pa.string())


def drop_common_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS,
                      batches: int = BATCHES, id_col: str = "doc_id", text_col: str = "text",
                      lines_col: str = "n_lines", dropped_col: str = "n_dropped") -> DataFrame:
    """Drop lines found in at least `min_documents` documents, except from the one with the largest id.

    Ids are numbers. Returns every row of `docs` with all its columns, the text
    replaced by what is left, and two counts of lines: all of them before (`lines_col`) and
    the dropped ones (`dropped_col`); columns of these two names are replaced. A null or empty text is one empty line and
    comes back empty. Rows repeated under one id count as one document and lose
    the same lines; a row without an id is not counted and loses nothing.
    """
    lines = stored(line_hashes(docs.where(F.col(id_col).isNotNull()), min_chars, id_col, text_col)
                   .withColumnRenamed(id_col, "doc"))
    steps = [1 - n / batches for n in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("doc", steps or [0.5])).first()[0] if steps else None
    runs, upper = LineRuns(min_documents), None
    for cut in [*sorted(set(cuts or []), reverse=True), None]:
        batch = lines.select("low", "high", "doc")
        batch = batch if upper is None else batch.where(F.col("doc") <= upper)
        runs.add(batch if cut is None else batch.where(F.col("doc") > cut))
        upper = cut
    dropped = (lines.join(runs.common(), ["low", "high"]).where("doc <> keeper")
               .groupBy(F.col("doc").alias("dropped_doc")).agg(F.collect_set("line").alias("dropped_lines")))
    # Dropped lines grow with the corpus, so texts are always dealt by id to meet them. The
    # documents' own columns travel as one, so their names can't clash.
    dropped = stored(dropped).hint("merge")
    rows = docs.select(F.struct("*").alias("row"))
    whole = F.coalesce(F.col("row")[text_col], F.lit(""))
    return rows.join(dropped, F.col("row")[id_col] == F.col("dropped_doc"), "left").select(
        *(without_lines(whole, F.col("dropped_lines")).alias(c) if c == text_col else F.col("row")[c].alias(c)
          for c in docs.columns if c not in (lines_col, dropped_col)),
        (F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias(lines_col),
        F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("bigint").alias(dropped_col))


def documents_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Common lines dropped from the whole documents table, with a digest of each text that is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
