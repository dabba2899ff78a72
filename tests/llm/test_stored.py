"""Intermediate tables leave nothing behind but themselves."""

import time

import pytest

from cardiolens.llm.stored import _FREE_SHUFFLES, PassingTables, stored


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


@pytest.mark.parametrize("before", [None, "false", "true"])
def test_shuffle_files_go_once_a_table_is_written(spark, before):
    if before is not None:
        spark.conf.set(_FREE_SHUFFLES, before)
    try:
        files = shuffle_files(spark)
        numbers = spark.range(10_000).repartition(4, "id")
        with PassingTables(spark) as store:
            for write in (store, stored):
                table = write(numbers)
                end = time.time() + 2
                while (left := shuffle_files(spark) - files) and time.time() < end:
                    time.sleep(0.1)  # Spark deletes them in the background
                assert not left
        assert table.count() == 10_000
        assert spark.conf.get(_FREE_SHUFFLES, None) == before
    finally:
        spark.conf.unset(_FREE_SHUFFLES)
