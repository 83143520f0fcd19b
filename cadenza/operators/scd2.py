"""Versioned (type 2) artist dimension.

Rule, per load date D with one snapshot row per artist:

* an artist is *changed* when it has a current row and the snapshot's followers or popularity
  differ from that row's (a comparison with NULL is never a difference);
* each changed current row is closed: ``valid_to = D - 1``, ``is_current = false``;
* every snapshot artist without a current row (new, or just closed) gets a current row with the
  snapshot's values and ``valid_from = D``;
* artists absent from the snapshot keep their rows; other column edits create no row.

``build_history`` applies all snapshots at once. Because an artist's history depends only on its
own snapshots, it folds each artist's snapshots (one per snapshot date, so a bounded list) with
the ``aggregate`` higher-order function on the JVM. ``apply_snapshot`` is the same rule as an
incremental load of one snapshot into an existing dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.keys import assign_keys

#: Columns compared to decide whether an artist changed.
TRACKED = ("followers", "popularity")

#: Snapshot columns carried into the dimension.
ATTRIBUTES = ("artist_name", "followers", "popularity", "monthly_listeners", "verified")

DIM_COLUMNS = [
    "artist_key", "artist_id", "artist_name", "followers", "popularity", "monthly_listeners",
    "verified", "valid_from", "valid_to", "is_current",
]


def _differs(old: Column, new: Column, tracked=TRACKED) -> Column:
    out = F.lit(False)
    for c in tracked:
        out = out | F.coalesce(old[c] != new[c], F.lit(False))
    return out


def one_row_per_snapshot(snapshots: DataFrame) -> DataFrame:
    """Exact repeated rows count once; copies of one (artist, snapshot date) collapse."""
    return snapshots.dropDuplicates().dropDuplicates(["artist_id", "snapshot_date"])


def build_history(snapshots: DataFrame, tracked=TRACKED) -> DataFrame:
    """The artist dimension after applying every snapshot date in ascending order (no keys)."""
    snaps = one_row_per_snapshot(snapshots)
    entry = F.struct(F.col("snapshot_date"), *[F.col(c) for c in ATTRIBUTES])
    per_artist = snaps.groupBy("artist_id").agg(F.array_sort(F.collect_list(entry)).alias("snaps"))
    empty = F.slice(F.col("snaps"), 1, 0)

    def step(acc: Column, s: Column) -> Column:
        opens = (F.size(acc) == 0) | _differs(F.element_at(acc, -1), s, tracked)
        return F.when(opens, F.array_append(acc, s)).otherwise(acc)

    versions = per_artist.select("artist_id", F.aggregate("snaps", empty, step).alias("v"))
    with_end = versions.select(
        "artist_id",
        F.transform(
            "v",
            lambda x, i: x.withField(
                "valid_to", F.date_sub(F.try_element_at(F.col("v"), i + 2)["snapshot_date"], 1)
            ),
        ).alias("v"),
    )
    rows = with_end.select("artist_id", F.explode("v").alias("x"))
    return rows.select(
        "artist_id",
        *[F.col("x")[c].alias(c) for c in ATTRIBUTES],
        F.col("x.snapshot_date").alias("valid_from"),
        F.col("x.valid_to").alias("valid_to"),
        F.col("x.valid_to").isNull().alias("is_current"),
    )


def with_artist_keys(history: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Give each version a key; versions already in ``existing`` keep theirs."""
    keyed = assign_keys(history, ["artist_id", "valid_from"], "artist_key", existing)
    return keyed.select(*DIM_COLUMNS)


def apply_snapshot(
    dim: DataFrame, snapshot: DataFrame, load_date: dt.date, tracked=TRACKED
) -> DataFrame:
    """The dimension after loading one snapshot on ``load_date`` (keys kept, new rows keyed)."""
    snap = one_row_per_snapshot(snapshot).select("artist_id", *ATTRIBUTES)
    current = dim.where("is_current")
    s = snap.alias("s")
    c = current.alias("c")
    changed = c.join(s, "artist_id").where(
        _differs(F.struct(*[F.col(f"c.{k}").alias(k) for k in tracked]),
                 F.struct(*[F.col(f"s.{k}").alias(k) for k in tracked]), tracked)
    ).select("artist_id").distinct()
    closing = F.col("is_current") & F.col("_changed")
    flagged = dim.join(changed.withColumn("_changed", F.lit(True)), "artist_id", "left").fillna(
        {"_changed": False}
    )
    kept = flagged.select(
        *[
            F.when(closing, F.lit(load_date - dt.timedelta(days=1))).otherwise(F.col(x)).alias(x)
            if x == "valid_to"
            else F.when(closing, F.lit(False)).otherwise(F.col(x)).alias(x)
            if x == "is_current"
            else F.col(x)
            for x in DIM_COLUMNS
        ]
    )
    still_current = current.join(changed, "artist_id", "left_anti").select("artist_id")
    opening = snap.join(still_current, "artist_id", "left_anti").select(
        "artist_id",
        *ATTRIBUTES,
        F.lit(load_date).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    opened = with_artist_keys(opening, dim.select("artist_id", "valid_from", "artist_key"))
    return kept.unionByName(opened)


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Per snapshot date, the artists whose version its load opened, closed or kept current.

    A version closes on the day before the next one opens, so both come from the same row. The
    versions that stay current follow from running totals over the few snapshot dates.
    """
    history = build_history(snapshots).select("valid_from", (F.lag("valid_from").over(Window.partitionBy("artist_id").orderBy("valid_from")).isNotNull()).alias("again"))
    opened = history.groupBy(F.col("valid_from").alias("snapshot_date")).agg(F.count(F.lit(1)).alias("opened"), F.count_if("again").alias("closed"))
    dates = snapshots.select("snapshot_date").distinct().join(opened, "snapshot_date", "left").fillna(0)
    before = F.sum(F.col("opened") - F.col("closed")).over(Window.orderBy("snapshot_date")) - F.col("opened")
    return dates.select("snapshot_date", "opened", "closed", before.cast("bigint").alias("kept"))
