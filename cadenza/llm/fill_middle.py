"""Fill-in-the-middle examples: texts cut at two places and put in another order.

Cuts are drawn in code points, but texts are handled as UTF-8 bytes. An index of a text's exceptions,
the positions of its multibyte characters and the bytes that each has beyond one, turns one into the
other by a binary search; between exceptions, and in plain ASCII texts, that is mere arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import table

#: What marks the prefix, the suffix and the middle in an example.
MARKS = (b"<P>", b"<S>", b"<M>")
#: Percentage of texts that stay plain, and of the others that begin with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20


class Exceptions:
    """Positions of a UTF-8 text's multibyte characters, for cuts between characters."""

    def __init__(self, raw: bytes) -> None:
        self.at_byte = self.at_character = self.excess = np.zeros(0, np.int64)
        if not raw.isascii():
            data = np.frombuffer(raw, np.uint8)
            self.at_byte = np.flatnonzero(data >= 0xC0)
            lead = data[self.at_byte]
            more = 1 + (lead >= 0xE0) + (lead >= 0xF0).astype(np.int64)
            self.excess = np.cumsum(more)
            self.at_character = self.at_byte - (self.excess - more)
        self.characters = len(raw) - (int(self.excess[-1]) if len(self.excess) else 0)

    def to_byte(self, character: int) -> int:
        """The byte where a character begins; the text's length for its number of characters."""
        before = np.searchsorted(self.at_character, character)
        return character + (int(self.excess[before - 1]) if before else 0)

    def to_character(self, byte: int) -> int:
        """How many characters end at or before a byte between two characters."""
        before = np.searchsorted(self.at_byte, byte)
        return byte - (int(self.excess[before - 1]) if before else 0)


def example(raw: bytes, name: str, seed: int = 1) -> tuple[int, str, int | None, int | None, bytes]:
    """(characters, form, characters of the prefix, of the middle, output) of one text.

    The SHA-256 of seed and name decides the cuts and the form: ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain``. Empty texts and those that hold a mark stay plain.
    """
    draw = hashlib.sha256(f"{seed}:{name}".encode()).digest()
    one, two, plain, first = (int.from_bytes(draw[i:i + 4]) for i in range(0, 16, 4))
    index = Exceptions(raw)
    n = index.characters
    if not raw or plain % 100 >= 100 - PLAIN or any(m in raw for m in MARKS):
        return n, "plain", None, None, raw
    start, end = sorted((one % (n + 1), two % (n + 1)))
    a, b = index.to_byte(start), index.to_byte(end)
    parts = [MARKS[0] + raw[:a], MARKS[1] + raw[b:]]
    form = "spm" if first % 100 < SUFFIX_FIRST else "psm"
    return n, form, start, end - start, b"".join([*(parts if form == "psm" else parts[::-1]), MARKS[2], raw[a:b]])


def restore(output: bytes, form: str) -> bytes:
    """The text that an example of the given form was made from."""
    if form == "plain":
        return output
    second = output.index(MARKS[1] if form == "psm" else MARKS[0], 1)
    third = output.index(MARKS[2], second)
    parts = output[len(MARKS[0]):second], output[second + len(MARKS[0]):third]
    prefix, suffix = parts if form == "psm" else parts[::-1]
    return prefix + output[third + len(MARKS[2]):] + suffix


def examples(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1, restored: bool = False) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) per row of ``docs``, in one pass.

    ``n`` counts the text's code points; the two lengths are null for plain texts. A null text
    counts as empty, and a null key as an empty name. Rows with equal keys are cut by the same
    draw. With ``restored`` a last column holds the text rebuilt from output and form alone.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
        for part in parts:
            names = ("" if k is None else str(k) for k in part.column(0).to_pylist())
            made = [example(raw or b"", name, seed) for name, raw in zip(names, part.column(1).to_pylist())]
            columns = [part.column(0), *(pa.array([m[i] for m in made], kind) for i, kind in enumerate(kinds))]
            if restored:
                columns.append(pa.array([restore(m[4], m[1]) for m in made], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=["key", "n", "form", "prefix_chars", "middle_chars", "output", "restored"][:len(columns)])

    columns = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary" + ", restored binary" * restored
    made = docs.select(docs[key].alias("key"), docs[text].cast("binary")).mapInArrow(batches, f"key {docs.schema[key].dataType.simpleString()}, {columns}")
    made = made.withColumn("output", F.col("output").cast("string"))
    return (made.withColumn("restored", F.col("restored").cast("string")) if restored else made).withColumnRenamed("key", key)


def document_examples(spark: SparkSession, folder: str) -> DataFrame:
    """How is each document cut for fill-in-the-middle training, and can its text be rebuilt?"""
    made = examples(table(spark, folder, "documents"), restored=True)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
