"""Surrogate keys for dimension members.

Existing members keep their key. New members are numbered after the current maximum without a
global sort: each member falls into one of ``buckets`` hash buckets, the bucket sizes (one row
per bucket) give each bucket a starting offset, and members are numbered inside their bucket.
The numbering depends only on the set of new members, so re-running gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def assign_keys(
    members: DataFrame,
    natural_key: list[str],
    key_col: str,
    existing: DataFrame | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """``members`` with a ``key_col`` column and an ``is_new`` flag.

    ``existing`` holds (natural_key..., key_col) of members keyed before; they keep their keys.
    """
    spark = members.sparkSession
    if existing is not None:
        known_keys = existing.select(*natural_key, key_col)
        known = members.join(known_keys, natural_key, "inner").withColumn("is_new", F.lit(False))
        fresh = members.join(known_keys.select(*natural_key), natural_key, "left_anti")
        base = existing.agg(F.max(key_col)).first()[0] or 0
    else:
        known = None
        fresh = members
        base = 0
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(buckets)).cast("int")
    fresh = fresh.withColumn("_bucket", bucket)
    # One row per non-empty bucket: a bounded table of at most `buckets` rows.
    sizes = sorted(
        (r["_bucket"], r["n"]) for r in fresh.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], base
    for b, n in sizes:
        offsets.append((b, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, base)], "_bucket int, _offset long")
    w = Window.partitionBy("_bucket").orderBy(*natural_key)
    numbered = (
        fresh.join(F.broadcast(offset_df), "_bucket")
        .withColumn(key_col, (F.col("_offset") + F.row_number().over(w)).cast("bigint"))
        .withColumn("is_new", F.lit(True))
        .drop("_bucket", "_offset")
    )
    if known is None:
        return numbered
    return known.unionByName(numbered)
