"""Writing partitioned tables."""

from fieldrank.sources import sinks


def test_few_partitions_are_written_without_sorting(spark, tmp_path):
    rows = spark.range(0, 3000, 1, 2).selectExpr("id", "id % 3 AS part")
    before = spark.conf.get(sinks.OPEN_FILES_CONF)
    written = sinks.write_table(rows, str(tmp_path / "t"), ["part"], open_files=3)
    assert sorted(map(tuple, written.collect())) == [(i, i % 3) for i in range(3000)]
    assert {p.name for p in (tmp_path / "t").iterdir() if p.is_dir()} == {"part=0", "part=1", "part=2"}
    assert spark.conf.get(sinks.OPEN_FILES_CONF) == before
