"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of all entries by distance
from it. A vector walks the list of the best entry so far, moves to the list of any better one that
it meets, never measures an entry twice, and stops once the list is beyond twice its distance from
the best: whatever comes later can't be nearer. Components are integers, so all results are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.hot_keys import join_unique
from cadenza.llm.storage import stored, table

#: Parts of a vector, entries of each part's codebook, rounds of training, and steps per unit.
PARTS, ENTRIES, ROUNDS, SCALE = 16, 64, 2, 256
#: Integer components stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Vectors coded at a time.
ROWS = 4096


class Codebooks:
    """The entries of every part, each with its distance-sorted list of the others."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries  # part, entry, component
        apart = ((entries[:, :, None] - entries[:, None]) ** 2).sum(axis=3)
        self.lists = np.argsort(apart, axis=2, kind="stable")
        self.gaps = np.take_along_axis(apart, self.lists, axis=2)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) of every part of every vector; ties go to the lower entry."""
        parts, entries, width = self.entries.shape
        points = vectors.reshape(-1, width)
        part = np.tile(np.arange(parts), len(vectors))
        best = np.zeros(len(points), np.int64)
        least = ((points - self.entries[part, best]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), entries), bool)
        seen[:, 0] = True
        at = np.zeros(len(points), np.int64)  # place in the list of the best entry
        walking = np.arange(len(points))
        while len(walking):
            p, from_best = part[walking], (part[walking], best[walking], at[walking])
            near = self.gaps[from_best] <= 4 * least[walking]
            walking, p, met = walking[near], p[near], self.lists[from_best][near]
            at[walking] += 1
            new = ~seen[walking, met]
            asked, met = walking[new], met[new]
            seen[asked, met] = True
            distance = ((points[asked] - self.entries[p[new], met]) ** 2).sum(axis=1)
            better = (distance < least[asked]) | (distance == least[asked]) & (met < best[asked])
            moved = asked[better]
            best[moved], least[moved], at[moved] = met[better], distance[better], 0
            walking = walking[at[walking] < entries]
        return best.reshape(-1, parts), least.reshape(-1, parts)

    def digest(self) -> str:
        """SHA-256 of all components, by part, entry and position."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Rows of equal length as integers, steps of 1 / ``SCALE`` rounded down."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    sizes = np.unique(np.diff(vectors.offsets.to_numpy()))
    if len(sizes) > 1 or len(sizes) and sizes[0] % parts:
        raise ValueError(f"vectors must have one length that {parts} divides, not {sizes.tolist()}")
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // SCALE}")
    return values.astype(np.int64).reshape(len(vectors), -1)


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts:
        for start in range(0, len(part), ROWS):
            yield part.slice(start, ROWS)


def _first_entries(kept: DataFrame, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest keys; repeated keys in order of their vectors."""
    rows = kept.select("key", "vector").orderBy("key", "vector").limit(entries).toArrow().combine_chunks()
    if not len(rows):
        return np.zeros((parts, 0, 1), np.int64)
    return _integers(rows["vector"].combine_chunks(), parts).reshape(len(rows), parts, -1).transpose(1, 0, 2)


def _refined(kept: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with every used entry at the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for block in _blocks(batches):
            vectors = _integers(block.column(0), parts)
            at = (books.nearest(vectors)[0] + np.arange(parts) * entries).ravel()
            np.add.at(sums, at, vectors.reshape(-1, width))
            counts += np.bincount(at, minlength=parts * entries)
        used = np.flatnonzero(counts)
        place = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums[used].ravel()), pa.array(np.repeat(counts[used], width))], names=["place", "total", "n"])

    # One row per component of the codebooks, however many vectors there are.
    found = kept.select("vector").mapInArrow(add_up, "place bigint, total bigint, n bigint").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow()
    moved = books.entries.copy().ravel()
    moved[found["place"].to_numpy()] = found["total"].to_numpy() // found["n"].to_numpy()
    return Codebooks(moved.reshape(books.entries.shape))


def encode(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks]:
    """(key, label, code, error) for every sound vector, and the codebooks that decode the codes.

    ``code`` has two hex digits per part, ``error`` is the squared distance between a vector's
    integers and the entries that stand for it. Vectors that are null or empty, or hold a null or
    a number that isn't finite, are left out. All others must have one length that ``parts``
    divides. The codebooks begin with the vectors of the smallest keys, fewer if there are fewer,
    and learn from all rows. Repeated rows count as often as they occur.
    """
    sound = F.expr("size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < CAST('Infinity' AS DOUBLE))")
    kept = rows.select(rows[key].alias("key"), rows[vector].alias("vector"), rows[label].alias("label")).where(sound)
    books = Codebooks(_first_entries(kept, parts, entries))
    for _ in range(rounds if books.entries.size else 0):
        books = _refined(kept, books)
    digits = np.array([f"{i:02x}" for i in range(max(256, entries))], object)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            nearest, distance = books.nearest(_integers(block.column(2), parts))
            codes = pa.array(["".join(row) for row in digits[nearest]], pa.string())
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), codes, pa.array(distance.sum(axis=1))], names=["key", "label", "code", "error"])

    kind = lambda c: rows.schema[c].dataType.simpleString()
    coded = kept.select("key", "label", "vector").mapInArrow(code, f"key {kind(key)}, label {kind(label)}, code string, error bigint")
    return coded.withColumnsRenamed({"key": key, "label": label}), books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """What is each embedding's short code, and how much do the codes lose, per vector and per label?"""
    coded, books = encode(table(spark, folder, "embeddings"))
    coded = stored(coded)
    lost = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return join_unique(coded, lost, ["label"], "left").select("vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
