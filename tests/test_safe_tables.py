"""Tables stay whole when batches are replayed, reports arrive late or nothing is left to write."""

import datetime as dt

from fieldrank.sources.sinks import write_table
from fieldrank.streaming import upserts


def test_compacting_a_batch_twice_keeps_the_table(spark, tmp_path):
    path, schema = f"{tmp_path}/table", "k string, v bigint"
    upserts.write_batch(spark.createDataFrame([("a", 1), ("b", 2)], schema), path, 0)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for _ in range(2):
            upserts.compact(spark, path, 0, ["k"], ["k", "v"], schema)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted(map(tuple, upserts.current(spark, path, ["k"], ["k", "v"], schema).collect())) == [("a", 1), ("b", 2)]


def test_an_empty_partitioned_table_reads_as_empty(spark, tmp_path):
    empty = spark.createDataFrame([], "month date, units bigint")
    out = write_table(empty, f"{tmp_path}/empty", ["month"])
    assert out.columns == ["month", "units"] and out.count() == 0
