"""Shards along a Hilbert curve, so that a filter on any of several dimensions skips most files.

Language, source and length are quantised to 16 steps each. The Hilbert curve visits the 4,096
cells so that neighbours on it are alike in all three; the documents are ordered by cell and the
order is cut into runs of equal length. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import free_name, stored, table

#: Bits per dimension.
DEPTH = 4
#: Each cell is numbered in parts, at least so many and one for so many rows, so that a crowded cell is no single task.
PARTS, PART_ROWS = 64, 1_000_000


def hilbert_order(dimensions: int = 3, depth: int = DEPTH) -> list[int]:
    """The place on the curve of every cell, with the cells in row-major order.

    A cell's steps become its place by undoing the curve's reflections and swaps from the highest
    bit down, then reading the bits as a Gray code.
    """
    places = []
    for cell in range(1 << dimensions * depth):
        at = [cell >> depth * (dimensions - 1 - d) & (1 << depth) - 1 for d in range(dimensions)]
        bit = 1 << depth - 1
        while bit > 1:
            for d in range(dimensions):
                if at[d] & bit:
                    at[0] ^= bit - 1
                else:
                    swap = (at[0] ^ at[d]) & bit - 1
                    at[0], at[d] = at[0] ^ swap, at[d] ^ swap
            bit >>= 1
        gray = 0
        for b in range(depth - 1, -1, -1):
            for d in range(dimensions):
                gray = gray << 1 | at[d] >> b & 1
        place = gray
        while gray := gray >> 1:
            place ^= gray
        places.append(place)
    return places


def _comparable(column: str, kind: str) -> Column:
    """The column's values in their own order, with null as lowest: texts as they are, others as numbers."""
    return F.coalesce(F.col(column), F.lit("")) if kind == "string" else F.coalesce(F.col(column).cast("double"), F.lit(-1.0))


def _text_cuts(rows: DataFrame, column: str, total: int, steps: int) -> list[str]:
    """The texts that cut ``rows`` into ``steps`` runs of about equal length when sorted by ``column``.

    Distinct texts are sorted over the cluster, and each range of them adds up its own rows.
    """
    counted = rows.groupBy(column).agg(F.count("*").alias("n")).repartitionByRange(PARTS, column)
    counted = stored(counted.withColumn("range", F.spark_partition_id()))
    ranges = counted.groupBy("range").agg(F.sum("n").alias("rows"))
    starts = ranges.select("range", (F.sum("rows").over(Window.orderBy("range")) - F.col("rows")).alias("start"))
    here = F.sum("n").over(Window.partitionBy("range").orderBy(column))
    running = counted.join(F.broadcast(starts), "range").select(column, (F.col("start") + here).alias("running"))
    cuts = running.agg(*(F.min(F.when(F.col("running") * steps >= total * s, F.col(column))) for s in range(1, steps))).first()
    return [cut for cut in cuts if cut is not None]


def place(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text", by: tuple[str, str, str] = ("lang", "source", "n_chars")) -> DataFrame:
    """(key, size, text_crc32, shard, slot) per row; shard sizes differ by at most one row.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` counts from 0 in each shard. The three
    dimensions ``by`` may be numbers, dates or texts; a null lies below all numbers and dates, and
    counts as an empty text. Each is cut at its own 16-quantiles. Repeated rows and keys get slots of their own. A null text counts as
    empty, and an empty table gives an empty result.
    """
    kinds = dict(docs.dtypes)
    whole = F.coalesce(docs[text], F.lit(""))
    rows = stored(docs.select(
        docs[key].alias("key"), (F.octet_length(whole) + 16).cast("bigint").alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"),
        *(_comparable(c, kinds[c]).alias(f"d{i}") for i, c in enumerate(by))))
    steps = 1 << DEPTH
    numbers = [i for i, c in enumerate(by) if kinds[c] != "string"]
    total, *found = rows.agg(F.count("*"), *(F.percentile_approx(f"d{i}", [s / steps for s in range(1, steps)], 1000) for i in numbers)).first()
    cuts = dict(zip(numbers, found)) | {i: _text_cuts(rows, f"d{i}", total, steps) for i in range(3) if i not in numbers}
    cell = F.lit(0)
    for i in range(3):
        cell = cell * steps + sum((F.when(F.col(f"d{i}") > cut, 1).otherwise(0) for cut in cuts[i] or ()), F.lit(0))
    curve = F.expr("array(" + ",".join(map(str, hilbert_order())) + ")")
    part = F.pmod(F.xxhash64("key", "text_crc32"), F.lit(max(PARTS, total // PART_ROWS)))
    rows = rows.select("key", "size", "text_crc32", F.element_at(curve, cell + 1).alias("cell"), part.alias("part"))
    # The place where each begins comes from their counts alone.
    counts = rows.groupBy("cell", "part").agg(F.count("*").alias("n"))
    cells = counts.groupBy("cell").agg(F.sum("n").alias("n"))
    before = cells.select("cell", (F.sum("n").over(Window.orderBy("cell")) - F.col("n")).alias("cell_start"))
    starts = counts.join(before, "cell").select(
        "cell", "part", (F.col("cell_start") + F.sum("n").over(Window.partitionBy("cell").orderBy("part")) - F.col("n")).alias("start"))
    within = F.row_number().over(Window.partitionBy("cell", "part").orderBy("key", "text_crc32", "size"))
    numbered = rows.withColumn("within", within).join(starts, ["cell", "part"]).withColumn("at", F.expr("start + within - 1"))
    return numbered.withColumn("shard", F.expr(f"CAST(at * {shards} DIV {max(1, total)} AS INT)")).select(
        F.col("key").alias(key), "size", "text_crc32", "shard",
        F.expr(f"at - (shard * {total}L + {shards - 1}) DIV {shards}").alias("slot"))


def write_shards(docs: DataFrame, placed: DataFrame, path: str, files: int, key: str = "doc_id") -> None:
    """Write documents with unique keys in curve order, a folder per shard, in about ``files`` files.

    The folders are named after the new column ``shard``, or ``shard_`` if the documents have one.
    """
    shard, slot, own = (free_name(c, docs.columns) for c in ("shard", "slot", "own_key"))
    where = placed.select(F.col(key).alias(own), F.col("shard").alias(shard), F.col("slot").alias(slot))
    ordered = docs.join(where, F.col(key) == F.col(own)).drop(own).repartitionByRange(files, shard, slot)
    ordered.sortWithinPartitions(shard, slot).drop(slot).write.partitionBy(shard).parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document go when the corpus is cut into 40 shards of equal row counts?"""
    return place(table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
