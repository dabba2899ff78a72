"""Keyed merges: upserting patient visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.operators.stages import quoted


def latest_per_key(visits: DataFrame, key: str, order: list[str], count_name: str = "visits",
                   record_key: str = "record_id") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values, plus
    the number of distinct records. ``max_by`` is combined map-side, so a key
    holding many rows never gathers them in one place."""
    value_cols = [c for c in visits.columns if c != key]
    ranked = F.struct(*[F.col(c) for c in order])
    latest = F.max_by(F.struct(*[quoted(c) for c in value_cols]), ranked)
    distinct_visits = visits.dropDuplicates([record_key])
    return distinct_visits.groupBy(key).agg(latest.alias("_row"), F.count(F.lit(1)).alias(count_name)).select(
        *[F.col(f"_row.{c}").alias(c) if c != key else F.col(key) for c in [key] + value_cols], count_name
    ).select(*visits.columns, count_name)


def upsert_latest(current: DataFrame | None, batch: DataFrame, key: str, order: list[str],
                  count_name: str = "visits", record_key: str = "record_id") -> DataFrame:
    """Merge a batch of visits into the current table keyed by ``key``.

    The newer of the stored row and the batch's latest row wins by ``order``
    and visit counts add up. Because max and sum are associative, merging in
    any batch boundaries gives the same table, provided each record falls in
    exactly one batch.
    """
    fresh = latest_per_key(batch, key, order, count_name, record_key)
    if current is None:
        return fresh
    both = current.unionByName(fresh)
    value_cols = [c for c in both.columns if c not in (key, count_name)]
    ranked = F.struct(*[F.col(c) for c in order])
    merged = both.groupBy(key).agg(
        F.max_by(F.struct(*[quoted(c) for c in value_cols]), ranked).alias("_row"),
        F.sum(count_name).alias(count_name),
    )
    return merged.select(*[F.col(f"_row.{c}").alias(c) if c != key else F.col(key) for c in [key] + value_cols],
                         F.col(count_name).cast("long")).select(*current.columns)
