"""Keep-first deduplication.

A ``row_number`` window over the key lets Catalyst insert a partial ``WindowGroupLimit`` before
the shuffle, so only candidate rows cross the network. Groups here are small (copies of one
record), so no single window partition grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Identity of one play: the same listener starting the same track at the same instant.
PLAY_IDENTITY = ("user_id", "track_id", "listened_at")


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``. NULL keys form one group."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dedupe_plays(plays: DataFrame) -> DataFrame:
    """Drop redelivered plays: per play identity keep the row with the smallest stream_id."""
    return keep_first(plays, PLAY_IDENTITY, [F.col("stream_id").asc()])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeated rows count once."""
    return df.dropDuplicates()
