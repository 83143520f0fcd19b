"""Near-duplicate documents by SimHash fingerprints, with candidates pruned on a ring of segments.

A fingerprint's 64 bits are cut into three segments laid on a ring. Two fingerprints that differ
in at most ``BITS`` = 2 bits have a segment from which every chain of 1, 2 and 3 consecutive
segments stays within its share of the budget: 0, 1 and 2 differing bits. So candidates are
fingerprints that agree in one segment; the chain through the next segment drops most of them
before the whole distance is counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.components import components
from cadenza.llm.storage import free_name, numbered, stored, table

BITS = 2
#: First bit and width of each segment on the ring.
RING = ((0, 22), (22, 21), (43, 21))
#: A segment value shared by more fingerprints than this is searched through one-bit neighbours.
CROWDED = 1000
#: Bytes of text turned into words at a time.
PIECE = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LANES = np.uint64(0x0101010101010101)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE)
        end = space.start() if space else len(text)
        yield text[start:end].translate(_LOWER).split()
        start = end


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    rows = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    rows[: len(hashes)] = hashes
    rows = rows.reshape(-1, 255)
    for bit in range(8):  # one bit of each byte at a time; 255 of them fit a byte-wide sum
        sums = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def fingerprint(text: str | None, words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words are split at ASCII white space. A text of fewer than ``words``
    words is one shingle.
    """
    total, counts, carry = 0, np.zeros(64, np.int64), []
    digest = xxhash.xxh64_intdigest
    for more in _words((text or "").encode("utf-8", "surrogatepass")):
        found = carry + more
        shingles = zip(*(found[i:] for i in range(words)))
        hashes = np.fromiter((digest(b" ".join(s), 42) for s in shingles), np.uint64)
        if len(hashes):
            total += len(hashes)
            counts += _bit_counts(hashes)
        carry = found[-(words - 1):] if words > 1 else []
    if not total:
        return digest(b" ".join(carry), 42) if carry else 0
    return int(((2 * counts > total).astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum())


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(key, bits) per row: the fingerprint as a signed long. A null text counts as empty."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([fingerprint(t.as_py(), words) for t in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], names=["key", "bits"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(batches, f"key {kind}, bits bigint")


def _segment(bits: str, i: int) -> str:
    first, width = RING[i % len(RING)]
    return f"(shiftrightunsigned({bits}, {first}) & {(1 << width) - 1})"


def close_pairs(prints: DataFrame) -> DataFrame:
    """(a, b) links between the distinct fingerprints ``bits`` that differ in at most ``BITS`` bits.

    The links connect all fingerprints that are that close. Below ``CROWDED`` fingerprints per
    segment value every close pair is listed. A more crowded value, as left by a large family of
    near copies, would list pairs with the square of its size. There each fingerprint is sent to
    the 64 values one bit away and its own: two fingerprints meet at such a value if and only if
    they differ in at most two bits, at most 65 meet at one, and each is linked to the smallest.
    """
    at = prints.select("bits", F.expr("posexplode(array(" + ", ".join(_segment("bits", i) for i in range(len(RING))) + "))").alias("start", "value"))
    crowded = stored(at.groupBy("start", "value").count().where(F.col("count") > CROWDED).select("start", "value"))
    calm = at.join(crowded, ["start", "value"], "left_anti")
    chain = " OR ".join(
        f"(start = {i} AND bit_count({_segment('a ^ b', i + 1)}) <= {BITS * 2 // len(RING)})" for i in range(len(RING)))
    pairs = (
        calm.withColumnRenamed("bits", "a").join(calm.withColumnRenamed("bits", "b"), ["start", "value"])
        .where(F.expr(f"a < b AND ({chain}) AND bit_count(a ^ b) <= {BITS}")).select("a", "b")
    )
    near = at.join(crowded, ["start", "value"], "left_semi").select("bits").distinct()
    met = (
        near.select("bits", F.explode(F.expr("concat(array(bits), transform(sequence(0, 63), i -> bits ^ shiftleft(1L, i)))")).alias("at"))
        .groupBy("at").agg(F.array_sort(F.collect_list("bits")).alias("all")).where(F.size("all") > 1)
        .select(F.col("all")[0].alias("a"), F.explode(F.slice("all", 2, 64)).alias("b"))
    )
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """(key, fingerprint, component_id) per row of ``docs``.

    ``fingerprint`` is 16 hex digits. ``component_id`` is the smallest key among all documents
    reachable over fingerprints that differ in at most two bits, the document's own included.
    Texts without words, null ones among them, share fingerprint 0 and are linked like any other.
    Repeated rows and repeated keys are kept as they are. A null key never becomes a component's
    id unless no other key is there. Other columns of ``docs`` are ignored.
    """
    prints = stored(fingerprints(docs, key, text, words))
    classes = stored(prints.groupBy("bits").agg(F.min("key").alias("least")))
    roots = components(close_pairs(classes.select("bits")), "a", "b")
    linked = classes.join(roots.withColumnRenamed("node", "bits"), "bits")
    smallest = linked.groupBy("root").agg(F.min("least").alias("component_id"))
    merged = linked.select("bits", "root").join(smallest, "root").select("bits", "component_id")
    named = classes.join(merged, "bits", "left").select("bits", F.coalesce("component_id", "least").alias("component_id"))
    return prints.join(named, "bits").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(docs: DataFrame, text: str = "text", words: int = 3) -> DataFrame:
    """One document of each family of near copies, with all its columns.

    The row with the smallest place in the table's files stays, whatever its other columns hold.
    Null and empty texts are a family of their own, and an empty table stays empty.
    """
    row = free_name("row", docs.columns)
    rows = numbered(docs, row)
    first = near_duplicates(rows, row, text, words).where(F.col(row) == F.col("component_id")).select(row)
    return rows.join(first, row, "left_semi").select(*docs.columns)


def document_families(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other? One row per document with its family."""
    return near_duplicates(table(spark, folder, "documents"))
