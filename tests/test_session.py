"""Session settings keep a task's share of a large table small."""

from pyspark.sql import functions as F

from cadenza import session


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    session.prepare(spark)
    spark.range(5_500_000).select(F.rand(1).alias("x")).coalesce(1).write.parquet(str(tmp_path / "numbers"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")  # else a small file is shared out anyway
    try:
        assert spark.read.parquet(str(tmp_path / "numbers")).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
