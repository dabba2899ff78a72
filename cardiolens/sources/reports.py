"""Classification reports as CSV and as fixed-width text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.sources.csv import write_csv


def report_text(report: DataFrame, digits: int = 4) -> DataFrame:
    """The report as lines of fixed-width text: label column right-aligned to
    the widest label, then precision, recall and f1-score with ``digits``
    decimals and the support as a whole number; a blank line before accuracy."""
    widths = report.agg(F.max(F.length("label")).alias("w")).collect()[0]["w"] or 12
    width = max(widths, len("weighted avg"))
    fmt = f"%{width}s %9.{digits}f %9.{digits}f %9.{digits}f %9d"
    header = " " * width + "  precision    recall  f1-score   support"
    line = F.when(
        F.col("label") == "accuracy",
        F.format_string(f"%{width}s %9s %9s %9.{digits}f %9d", F.lit("accuracy"), F.lit(""), F.lit(""),
                        F.col("f1_score"), F.col("support").cast("long")),
    ).otherwise(F.format_string(fmt, F.col("label"), F.col("precision"), F.col("recall"), F.col("f1_score"),
                                F.col("support").cast("long")))
    ordered = report.withColumn("_i", F.monotonically_increasing_id())
    lines = F.when(F.col("label") == "accuracy", F.array(F.lit(""), line)).otherwise(F.array(line))
    body = ordered.select("_i", F.posexplode(lines).alias("_part", "value"))
    first = body.sparkSession.createDataFrame([(-2, 0, header), (-1, 0, "")], "_i long, _part int, value string")
    return first.unionByName(body).orderBy("_i", "_part").select("value")


def write_report(report: DataFrame, folder: str, digits: int = 4) -> None:
    """Write ``report.csv`` (one headed CSV folder) and ``report.txt`` (text lines)."""
    write_csv(report.coalesce(1), f"{folder}/report.csv")
    report_text(report, digits).coalesce(1).write.mode("overwrite").text(f"{folder}/report.txt")
