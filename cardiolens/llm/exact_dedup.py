"""Exact duplicates by sorting content.

Texts without their white space are dealt to range partitions by sampled
splitters and sorted there, so equal texts lie next to each other and are
compared in full. Large groups of copies are cut into runs that fall into
different partitions; one short row for each run then settles the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.operators.materialize import materialized
from cardiolens.sources.tables import read_table

WHITE_SPACE = "[ \t-\r]+"
#: Characters of a text that take part in choosing splitters; the hash of the whole text follows them.
SPLITTER_CHARS = 32


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the document that stays for every group of equal texts.

    Texts are equal when they are identical without white space (space, tab to
    carriage return); null counts as empty. The longest original stays, then the
    one with the smallest id; a null id comes last. Returns for every row the id,
    `keep_id`, `group_size`, `kept` and `text_sha256` of the text without white
    space. Of a repeated row one copy is kept at most.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_col).alias("id"), F.regexp_replace(text, WHITE_SPACE, "").alias("content"),
        F.struct((-F.length(text)).alias("shortness"), F.col(id_col).isNull().alias("unnamed"),
                 F.col(id_col).alias("id")).alias("rank"))
    rows = rows.withColumns({
        "head": F.substring("content", 1, SPLITTER_CHARS), "hash": F.xxhash64("content"),
        "run": F.pmod(F.xxhash64("id"), F.lit(runs))})

    # Partitioned by the first three columns already, so the windows only sort.
    equal = Window.partitionBy("head", "hash", "run", "content").orderBy("rank")
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = materialized(
        rows.repartitionByRange("head", "hash", "run")
        .select("id", "run", "rank", F.sha2("content", 256).alias("text_sha256"),
                F.row_number().over(equal).alias("place"), F.count("*").over(whole).alias("size")))

    group = Window.partitionBy("text_sha256")  # at most one row for each run
    settled = ranked.where("place = 1").select(
        "text_sha256", "run", F.min("rank").over(group).alias("best"), F.sum("size").over(group).alias("group_size"))
    return ranked.join(settled, ["text_sha256", "run"]).select(
        F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), "group_size",
        ((F.col("place") == 1) & F.col("rank").eqNullSafe(F.col("best"))).alias("kept"), "text_sha256")


def documents_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole documents table."""
    return exact_duplicates(read_table(spark, folder, "documents"))
