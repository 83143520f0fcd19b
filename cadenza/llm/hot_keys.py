"""Joins whose keys may be as frequent as a third of all rows."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that more than one row in so many has are hot, so there are always fewer of them than this.
SHARE = 1000


def join_unique(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of ``found``, which holds each combination of ``keys`` once.

    Nulls match nulls. The rows of a hot key are spread over as many places as a shuffle has
    partitions, and its one row of ``found`` is sent to each of them, so no key fills a task.
    ``rows`` is read three times and should be stored. ``how`` is "inner" or "left".
    """
    name = F.xxhash64(*keys)
    counted = rows.groupBy(name.alias("name")).agg(F.count("*").alias("n"))
    hot = [r.name for r in counted.where(F.col("n") * SHARE > rows.count()).collect()]
    places = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) if hot else 1
    place = F.when(name.isin(hot), F.pmod(F.spark_partition_id(), F.lit(places))).otherwise(0) if hot else F.lit(0)
    every = F.when(name.isin(hot), F.sequence(F.lit(0), F.lit(places - 1))).otherwise(F.array(F.lit(0))) if hot else F.array(F.lit(0))
    sent = found.withColumn("_place_sent", F.explode(every)).withColumnsRenamed({k: f"_sent_{k}" for k in keys})
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_sent_{k}")) for k in keys), F.col("_place") == F.col("_place_sent"))
    return rows.withColumn("_place", place).join(sent, same, how).drop("_place", "_place_sent", *(f"_sent_{k}" for k in keys))
