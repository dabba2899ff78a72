"""CSV exchange without loss, and table reads under declared schemas."""

import datetime

from pyspark.sql import types as T

from cardiolens.sources import csv as csv_io
from cardiolens.sources.tables import read_table


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    schema = T.StructType([
        T.StructField("k", T.LongType()), T.StructField("t", T.StringType()), T.StructField("x", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ])
    ts = datetime.datetime(2026, 3, 1, 12, 30, 45, 123456)
    # Made-up text values covering quoting, padding, line breaks and missing-value tokens.
    rows = [(1, 'say "hi", then go', 1.0e-7, ts), (2, " padded ", 170.4, ts), (3, "two\nlines", None, None),
            (4, None, 1e300, ts), (5, "NA", 0.1, ts), (6, "", -0.0, ts), (7, "é ü ✓", 2.5, ts)]
    df = spark.createDataFrame(rows, schema)
    csv_io.write_csv(df, f"{scratch}/out")
    back = {r["k"]: tuple(r) for r in csv_io.read_csv(spark, f"{scratch}/out", schema).collect()}
    assert back[1] == rows[0] and back[2] == rows[1] and back[3] == rows[2] and back[7] == rows[6]
    assert back[4] == rows[3]
    assert back[5][1] is None and back[6][1] is None  # text equal to a missing token comes back null


def test_read_without_schema_infers_types(spark, scratch):
    df = spark.createDataFrame([(1, "None")], "k int, t string")
    csv_io.write_csv(df, f"{scratch}/t")
    out = csv_io.read_csv(spark, f"{scratch}/t").collect()
    assert out[0]["k"] == 1.0 and out[0]["t"] is None


def test_declared_schema_read(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.001", "patients")
    assert df.schema["record_id"].dataType == T.LongType() and df.count() > 0


def test_only_files_with_line_breaks_in_fields_are_read_whole(spark, scratch):
    """Two made-up files: one plain, and one whose text fields hold line breaks, quotes and commas."""
    plain = [(i, f'say ""{i}"", twice') for i in range(3000)]
    odd = [(i, f'line {i}\nnext, ""{i}""\n') for i in range(3000, 3010)]
    for name, rows in (("plain", plain), ("odd", odd)):
        with open(f"{scratch}/{name}.csv", "w", newline="") as file:
            file.write("k,note\n" + "".join(f'{k},"{text}"\n' for k, text in rows))
    assert {f.rsplit("/", 1)[1] for f in csv_io.files_with_open_quotes(spark, scratch)} == {"odd.csv"}
    found = csv_io.read_csv(spark, scratch)
    assert sorted(map(tuple, found.collect())) == [(float(k), text.replace('""', '"')) for k, text in plain + odd]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert csv_io.read_csv(spark, f"{scratch}/plain.csv").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
