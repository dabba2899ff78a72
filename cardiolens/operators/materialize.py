"""Computing a frame once when several outputs read it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardiolens.sources.fs import work_root


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the cluster's shared checkpoint folder, so later jobs read the stored
    rows instead of recomputing them, even after losing executors."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint(eager=True)
