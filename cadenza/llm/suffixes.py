"""Repeated passages, found by a radix sort of all suffixes that goes no deeper than a passage.

Every byte of a text begins a suffix. Only the first ``least`` bytes of a suffix matter, its window.
The sort takes these digit by digit, the most significant first: a pass groups suffixes by their next
digit, and those alone in their group leave. The groups after the last digit are the repeated windows.

Suffixes that follow each other in a text mostly stay together, so they travel as one row:

1. A window's first digit is the stretch in it with the smallest hash. Up to a few hundred suffixes
   share one such stretch, and equal windows always choose the same.
2. The next digit is what all windows of a row have in common, in rows of at most ``TOGETHER``.
3. The last digit is the window itself, in rows of one.

After each pass, a row whose whole text occurs again is settled: all its windows are repeated. Only the
others go on to shorter rows. As a settled row may hold the windows that others look for, one row of
each text goes on with them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.hot_keys import join_unique
from cadenza.llm.storage import table
from cadenza.session import checkpoint_root, run_folder

#: Length of the windows in bytes.
LEAST = 400
#: Suffixes in a row of the second pass.
TOGETHER = 16
#: Windows of a text that are read at a time.
PIECE = 1 << 20

#: Two hashes name a text. ``anchor`` is where the first digit of a row's windows stands.
_TEXT = ["h1", "h2"]
_ROWS = "h1 bigint, h2 bigint, start bigint, n int, anchor bigint, digit bigint, whole bigint"
_MASK = (1 << 64) - 1


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and the powers of an odd base and of its inverse."""
    base = 0x9E3779B97F4A7C15
    power = lambda b: np.cumprod(np.array([1] + [b] * (2 * PIECE - 1), np.uint64), dtype=np.uint64)
    return np.random.default_rng(0).integers(1, 1 << 63, 256, np.uint64), power(base), power(pow(base, -1, 1 << 64))


def _first_digits(raw: bytes, least: int) -> tuple[np.ndarray, ...]:
    """(start, end, anchor, digit) of each run of windows that share their first digit."""
    size = least * 3 // 8 or 1
    letters, powers, inverse = _tables()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(letters[np.frombuffer(raw, np.uint8)] * powers[:len(raw)], out=sums[1:])
    hashes = (sums[size:] - sums[:-size]) * inverse[:len(raw) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    # The smallest hash of each window, from running minima of blocks; its place is in the low bits.
    place = np.uint64(2 * PIECE - 1)
    across, windows = least - size + 1, len(raw) - least + 1
    values = np.full(-(-len(hashes) // across) * across, _MASK, np.uint64)
    values[:len(hashes)] = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
    blocks = values.reshape(-1, across)
    left = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
    right = np.minimum.accumulate(blocks, axis=1).ravel()[across - 1:across - 1 + windows]
    anchors = (np.minimum(left, right) & place).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchors, prepend=-1))
    return starts, np.append(starts[1:], windows), anchors[starts], hashes[anchors[starts]].view(np.int64)


def _signed(value: int) -> int:
    return value - (value >> 63 << 64)


def _rows(found: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
    columns = zip(*found) if found else ((),) * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["h1", "h2", "start", "n", "anchor", "digit", "whole"])


def _first_pass(least: int) -> Callable:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for h1, h2, raw in zip(*(c.to_pylist() for c in part.columns)):
                for begin in range(0, len(raw) - least + 1, PIECE):
                    piece = raw[begin:begin + PIECE + least - 1]
                    for start, end, anchor, digit in zip(*(x.tolist() for x in _first_digits(piece, least))):
                        whole = xxhash.xxh3_64_intdigest(piece[start:end + least - 1])
                        found.append((h1, h2, begin + start, end - start, begin + anchor, digit, _signed(whole)))
                    if len(found) >= 1 << 16:
                        yield _rows(found)
                        found = []
            yield _rows(found)

    return batches


def _second_pass(least: int) -> Callable:
    """Rows of (h1, h2, raw, open runs) to runs of at most ``TOGETHER`` windows, cut at equal distances from the first digit."""
    together = max(1, min(TOGETHER, least // 4))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for h1, h2, raw, runs in zip(*(c.to_pylist() for c in part.columns)):
                for run in runs:
                    anchor, first, last = run["anchor"], run["start"], run["start"] + run["n"] - 1
                    for step in range((anchor - last) // together, (anchor - first) // together + 1):
                        high = anchor - step * together  # the last window that may be in this row
                        low = high - together + 1
                        seed = (run["digit"] + step) & _MASK
                        common = xxhash.xxh3_64_intdigest(raw[high:low + least], seed)
                        whole = xxhash.xxh3_64_intdigest(raw[max(0, low):high + least], seed)
                        start = max(low, first)
                        found.append((h1, h2, start, min(high, last) - start + 1, anchor, _signed(common), _signed(whole)))
                if len(found) >= 1 << 16:
                    yield _rows(found)
                    found = []
            yield _rows(found)

    return batches


def _last_pass(least: int) -> Callable:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = []
            for h1, h2, raw, runs in zip(*(c.to_pylist() for c in part.columns)):
                for run in runs:
                    for at in range(run["start"], run["start"] + run["n"]):
                        found.append((h1, h2, at, 1, run["anchor"], run["digit"], _signed(xxhash.xxh3_64_intdigest(raw[at:at + least]))))
                if len(found) >= 1 << 16:
                    yield _rows(found)
                    found = []
            yield _rows(found)

    return batches


class _Sort:
    """The tables that one run writes below the shared checkpoint folder; readers need them until the result is used."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder, self.count = spark, run_folder(checkpoint_root(spark), "suffixes"), 0

    def written(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def grouped(self, rows: DataFrame) -> DataFrame:
        """The rows that have company in their group, with ``settled`` and ``open``, each once.

        A settled row's whole text occurs again. Open are the rows that must be cut shorter, and one
        settled row of each text in their groups.
        """
        company = rows.groupBy("digit").agg(F.count("*").alias("members")).where("members > 1").select("digit")
        near = self.written(join_unique(rows, company, ["digit"]))
        texts = near.groupBy("digit", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*_TEXT, "start")).alias("first"))
        texts = self.written(texts)
        unsettled = texts.groupBy("digit").agg(F.min("copies").alias("fewest"))
        texts = join_unique(texts, unsettled, ["digit"])
        known = join_unique(near, texts, ["digit", "whole"])
        first = F.col("first") == F.struct(*_TEXT, "start")
        return self.written(known.select(*near.columns, F.expr("copies > 1").alias("settled"), (F.expr("fewest = 1") & first).alias("open")).distinct())


def _texts(docs: DataFrame, text: str) -> DataFrame:
    raw = F.coalesce(docs[text].cast("binary"), F.lit(b""))
    return docs.select(F.xxhash64(raw).alias("h1"), F.xxhash64(F.lit(1), raw).alias("h2"), raw.alias("raw"))


def repeated_spans(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """(h1, h2, spans, kept) for each distinct text with bytes in a string of ``least`` bytes that occurs again.

    ``h1`` and ``h2`` are hashes that name the text, ``spans`` lists the repeated stretches as (start, end)
    in UTF-8 bytes, without overlaps and in order, and ``kept`` holds the other bytes. Strings may
    overlap, and the other place may be in the same text, but none crosses texts. Null and shorter
    texts have no spans. ``docs`` is read several times and should be stored.
    """
    sort = _Sort(docs.sparkSession)
    texts = _texts(docs, text).where(F.octet_length("raw") >= least)
    runs = sort.grouped(sort.written(texts.mapInArrow(_first_pass(least), _ROWS)))
    # Texts with company travel once, one copy of each; map-side grouping leaves no hot text.
    run = F.struct("start", "n", "anchor", "digit")
    needed = runs.groupBy(*_TEXT).agg(F.collect_list(F.when(F.col("open"), run)).alias("runs"))
    held = sort.written(texts.groupBy(*_TEXT).agg(F.first("raw").alias("raw")).join(needed, _TEXT))
    shorter = sort.grouped(sort.written(held.where("size(runs) > 0").select(*_TEXT, "raw", "runs").mapInArrow(_second_pass(least), _ROWS)))
    asked = shorter.where("open").groupBy(*_TEXT).agg(F.collect_list(run).alias("runs"))
    windows = sort.grouped(sort.written(held.drop("runs").join(asked, _TEXT).select(*_TEXT, "raw", "runs").mapInArrow(_last_pass(least), _ROWS)))
    settled = [x.where("settled").select(*_TEXT, F.struct("start", (F.col("start") + F.col("n") - 1 + least).alias("end")).alias("span")) for x in (runs, shorter, windows)]
    spans = settled[0].unionByName(settled[1]).unionByName(settled[2]).groupBy(*_TEXT).agg(F.array_sort(F.collect_list("span")).alias("spans"))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for part in parts:
            merged, kept = [], []
            for raw, spans in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                whole: list[dict] = []
                for span in spans:
                    if whole and span["start"] <= whole[-1]["end"]:
                        whole[-1]["end"] = max(whole[-1]["end"], span["end"])
                    else:
                        whole.append(span)
                edges = [0, *(x for s in whole for x in (s["start"], s["end"])), len(raw)]
                merged.append(whole)
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(merged, kind), pa.array(kept, pa.binary())], names=[*_TEXT, "spans", "kept"])

    cuts = held.drop("runs").join(spans, _TEXT).select(*_TEXT, "raw", "spans")
    return sort.written(cuts.mapInArrow(cut, "h1 bigint, h2 bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"))


def without_repeats(docs: DataFrame, text: str = "text", least: int = LEAST) -> DataFrame:
    """``docs`` with every byte removed that belongs to a string of ``least`` bytes that occurs again.

    What is left of a character that was cut becomes U+FFFD. Other columns, rows with equal keys and
    texts that lose nothing stay as they are.
    """
    found = repeated_spans(docs, text, least).select("h1", "h2", "kept").withColumnsRenamed({"h1": "_h1", "h2": "_h2", "kept": "_kept"})
    raw = docs[text].cast("binary")
    named = docs.withColumns({"_h1": F.xxhash64(raw), "_h2": F.xxhash64(F.lit(1), raw)})
    rest = F.when(F.col("_kept").isNull(), F.col(text)).otherwise(F.make_valid_utf8(F.col("_kept").cast("string")))
    return join_unique(named, found, ["_h1", "_h2"], "left").withColumn(text, rest).select(*docs.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands elsewhere in passages of 400 bytes, and what is left?"""
    docs = table(spark, folder, "documents")
    found = repeated_spans(docs)
    lost = found.select(*_TEXT, F.expr("aggregate(spans, 0L, (sum, s) -> sum + s.end - s.start)").alias("lost"), F.size("spans").cast("bigint").alias("places"), F.sha2("kept", 256).alias("rest"))
    rows = docs.select("doc_id", "text").withColumn("raw", F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    rows = rows.select("doc_id", F.xxhash64("raw").alias("h1"), F.xxhash64(F.lit(1), "raw").alias("h2"), F.octet_length("raw").cast("bigint").alias("n_bytes"), F.sha2("raw", 256).alias("all"))
    rows = _Sort(spark).written(rows)
    return join_unique(rows, lost, _TEXT, "left").select(
        "doc_id", "n_bytes", F.coalesce("lost", F.lit(0)).alias("n_removed"), F.coalesce("places", F.lit(0)).alias("n_spans"), F.coalesce("rest", "all").alias("kept_sha256"))
