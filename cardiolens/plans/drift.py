"""How far incoming requests have moved from the records a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens import presets
from cardiolens.functions.text import canonical_level, parse_decimal
from cardiolens.plans import preprocessing as prep
from cardiolens.plans.scoring import distinct_requests

_NUMBERS = presets.REQUEST_NUMERIC_FIELDS


def _value_counts(rows: DataFrame, by: list[str], count: str, number) -> DataFrame:
    """Rows per field and usable value: numbers in ``number``, answers in ``level``."""
    def cell(field: str) -> Column:
        is_number = field in _NUMBERS
        return F.struct(F.lit(field).alias("field"),
                        (number(F.col(field)) if is_number else F.lit(None).cast("double")).alias("number"),
                        (F.lit(None).cast("string") if is_number else canonical_level(F.col(field), presets.synonyms_for(field))).alias("level"))
    cells = rows.select(*by, F.inline(F.array(*[cell(f) for f in presets.REQUEST_FIELDS])))
    usable = cells.where("number is not null or level is not null")
    return usable.groupBy(*by, "field", "number", "level").agg(F.count(F.lit(1)).alias(count))


def value_drift(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Distance, from 0 to 1, between the values of each month's requests and those of all records.

    ``requests`` has a ``month`` and the model's input fields as text,
    ``records`` the same fields as stored. For numbers the distance is the
    largest difference between the two shares of values up to any point, for
    answers half the sum of the differences in share. It is null where either
    side has no usable value. Both sides are first counted by value.
    """
    sent = _value_counts(requests, ["month"], "sent", parse_decimal)
    known = _value_counts(records, [], "known", lambda c: c.cast("double"))
    grid = requests.select("month").distinct().select("month", F.explode(F.array(*map(F.lit, presets.REQUEST_FIELDS))).alias("field"))
    both = (sent.withColumn("known", F.lit(0).cast("long"))
            .unionByName(grid.join(known, "field").withColumn("sent", F.lit(0).cast("long")))
            .groupBy("month", "field", "number", "level").agg(F.sum("sent").alias("sent"), F.sum("known").alias("known")))
    whole = Window.partitionBy("month", "field")
    upto = whole.orderBy("number", "level").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def gap(window_sum) -> Column:
        return F.abs(F.try_divide(window_sum("sent"), F.sum("sent").over(whole)) - F.try_divide(window_sum("known"), F.sum("known").over(whole)))

    gaps = both.select("month", "field", "sent", gap(lambda c: F.sum(c).over(upto)).alias("upto"), gap(F.col).alias("own"))
    distance = F.when(F.col("field").isin(_NUMBERS), F.max("upto")).otherwise(F.sum("own") / 2)
    found = gaps.groupBy("month", "field").agg(F.sum("sent").alias("requests"), distance.alias("distance"))
    return grid.join(found, ["month", "field"], "left").select(
        "month", "field", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"), "distance")


def request_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly drift of scoring requests from the patient records, field by field."""
    requests = distinct_requests(spark, source, ["measured_at"] + presets.REQUEST_FIELDS)
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("measured_at") / F.lit(86_400_000_000)).cast("int")), "month")
    return value_drift(requests.withColumn("month", month), prep.distinct_patients(spark, source, columns=presets.REQUEST_FIELDS))
