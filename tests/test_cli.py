"""The command line lists every job and runs one."""

from cardiolens import cli


def test_run_writes_a_result(spark, data_dir, scratch):
    assert cli.main(["run", "table_shapes", f"{data_dir}/sf0.001", "--out", f"{scratch}/shapes"]) == 0
    assert spark.read.parquet(f"{scratch}/shapes").count() == 5
    assert cli.main(["run", "no_such_job", f"{data_dir}/sf0.001"]) == 2
