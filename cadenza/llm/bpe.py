"""Byte-level BPE: every distinct word of the corpus is encoded once, then its ids go back to the texts.

Documents are cut into pre-tokens and gathered in blocks of bounded size. A block numbers its
distinct pre-tokens, so that a document becomes a list of numbers by position. Only the distinct
pre-tokens are dealt out by word over the cluster, encoded where they meet, and sent back to their
blocks, where the ids are put in the documents' order. Decoding looks ids up in the token table.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import table

#: How the published vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text in a block, and in a piece of a longer text.
BLOCK, PIECE = 1 << 24, 1 << 20
#: Distinct words are dealt into parts, at least so many and one for so many partitions of the
#: input; a task holds the words of one part at a time.
PARTS, PARTITIONS = 1024, 16

_BREAK = re.compile(r"(?<=[^\s]) (?=[^\s])")
_ASTRAL = re.compile("[\U00010000-\U0010ffff]")


@functools.cache
def _splitters() -> tuple:
    """The pattern compiled for any text, and a faster equal one for texts below U+10000."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))

    def kind(name: str) -> str:
        runs = regex.findall(name + "+", every)
        ends = [(part[0], part[-1]) for run in runs for part in ([run] if ord(run[-1]) - ord(run[0]) < len(run) else run)]
        return "".join(f"{re.escape(a)}-{re.escape(b)}" for a, b in ends)

    letter, number, space = kind(r"\p{L}"), kind(r"\p{N}"), kind(r"\s")
    # A word never begins with an apostrophe, so the commonest case may come first.
    plain = rf" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return regex.compile(PATTERN), re.compile(plain)


def pre_tokens(text: str) -> Iterator[list[str]]:
    """The pre-tokens of a text in order, in lists of bounded size."""
    start = 0
    while start < len(text):
        # A single space between two other characters always begins a pre-token.
        cut = _BREAK.search(text, start + PIECE)
        end = cut.start() if cut else len(text)
        part = text[start:end] if start or cut else text
        yield _splitters()[not _ASTRAL.search(part)].findall(part)
        start = end


class _Numbers(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Numbers, list, list[bytes]]]:
    """Blocks of documents: (name, numbered words, keys, packed numbers by position).

    A block is named by its texts, so that both passes over the same table name it alike.
    """
    pack = zstandard.ZstdCompressor(level=1).compress
    numbers, keys, rows, size, name = _Numbers(), [], [], 0, xxhash.xxh64()
    for part in parts:
        for key, text in zip(part.column(0), part.column(1)):
            text = text.as_py() or ""
            name.update(text.encode("utf-8", "surrogatepass") + b"\xff")
            found = [np.fromiter(map(numbers.__getitem__, words), "<u4", len(words)) for words in pre_tokens(text)]
            at = np.concatenate(found) if found else np.zeros(0, "<u4")
            keys.append(key)
            rows.append(pack(at.view(np.uint8).reshape(-1, 4).T.tobytes()))  # equal bytes side by side pack best
            size += len(text)
            if size >= BLOCK:
                yield name.intdigest() >> 1, numbers, keys, rows
                numbers, keys, rows, size, name = _Numbers(), [], [], 0, xxhash.xxh64()
    if keys:
        yield name.intdigest() >> 1, numbers, keys, rows


def _placed_words(parts: Iterator[pa.RecordBatch], deal: int) -> Iterator[pa.RecordBatch]:
    """Document rows to (part, block, numbers, words): each block's distinct words, dealt by word into ``deal`` parts."""
    pack = zstandard.ZstdCompressor(level=3).compress
    for block, numbers, _, _ in _blocks(parts):
        dealt: dict[int, tuple[list, list]] = {}
        for word, number in numbers.items():
            raw = word.encode("utf-8", "surrogatepass")
            to = dealt.setdefault(zlib.crc32(raw) % deal, ([], []))
            to[0].append(number)
            to[1].append(raw)
        columns = [pa.array(list(dealt), pa.int32()), pa.array([block] * len(dealt), pa.int64()),
                   pa.array([np.diff(n, prepend=0).astype("<u4").tobytes() for n, _ in dealt.values()], pa.binary()),
                   pa.array([pack(b"\xff".join(w)) for _, w in dealt.values()], pa.binary())]  # no UTF-8 text holds this byte
        yield pa.RecordBatch.from_arrays(columns, names=["part", "block", "numbers", "words"])


def _placed_texts(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Document rows to (block, key, at): each document as the numbers of its words by position."""
    for block, _, keys, rows in _blocks(parts):
        yield pa.RecordBatch.from_arrays([pa.array([block] * len(keys), pa.int64()), pa.array(keys, keys[0].type), pa.array(rows, pa.binary())], names=["block", "key", "at"])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _encoded_words(ranks: Broadcast):
    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        model, last = None, None
        unpack = zstandard.ZstdDecompressor().decompress
        for part in parts:
            model = model or tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks.value, special_tokens={})
            sizes, ids = [], []
            for at, words in zip(part.column("part").to_pylist(), part.column("words").to_pylist()):
                if at != last:
                    known, last = {}, at
                found = []
                for word in unpack(words).split(b"\xff"):
                    if (got := known.get(word)) is None:
                        got = known[word] = np.array(model.encode_ordinary(word.decode("utf-8", "surrogatepass")), "<u4")
                    found.append(got)
                sizes.append(np.array([len(x) for x in found], "<u4").tobytes())
                ids.append(np.concatenate(found).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("block"), part.column("numbers"), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())], names=["block", "numbers", "sizes", "ids"])

    return encode


def _reassembled(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Put the ids of one block's words at their positions in its documents."""
    unpack = zstandard.ZstdDecompressor().decompress
    join = lambda name: np.frombuffer(b"".join(words[name].to_pylist()), "<u4").astype(np.int64)
    numbers = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x, "<u4").cumsum(dtype=np.int64) for x in words["numbers"].to_pylist())])
    sizes, ids = join("sizes"), join("ids").astype(np.int32)
    if len(set(numbers.tolist())) < len(numbers):  # equal blocks of a table send equal words
        numbers, first = np.unique(numbers, return_index=True)
        starts = (np.cumsum(sizes) - sizes)[first]
        sizes = sizes[first]
    else:
        order = np.argsort(numbers)
        starts, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
    lists, ends = [], [0]
    for packed in texts["at"].to_pylist():
        at = np.frombuffer(unpack(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        if len(at) and at.max() >= len(sizes):
            raise ValueError("the documents changed between two reads; store them first")
        size = sizes[at]
        ends.append(ends[-1] + int(size.sum()))
        lists.append(ids[np.repeat(starts[at] - (np.cumsum(size) - size), size) + np.arange(size.sum())])
    if ends[-1] > 2**31 - 1:
        return pa.concat_tables(_reassembled(texts.slice(i, 1), words) for i in range(len(texts)))
    flat = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(lists) if lists else [], pa.int32()))
    return pa.table({"key": texts["key"], "ids": flat})


def _decoded(ids: pa.Array | pa.ChunkedArray, tokens: dict[int, bytes]) -> pa.Array:
    """The bytes that each list of ids stands for; a null list stands for none."""
    return pa.array([b"".join(map(tokens.__getitem__, x.values.to_pylist())) if x.is_valid else b"" for x in ids], pa.binary())


def encode(docs: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """(key, ids) per row of ``docs``, the ids that the whole text has without special tokens.

    With ``decoded`` there is a third column of that name, the bytes that the ids decode to. It is
    made where the ids are put in order, which takes half the Python workers of a later ``decode``.

    ``docs`` is read twice and must give the same rows in each partition both times, as a stored
    table does; a difference ends the job. Null and empty texts have no ids. Repeated rows and
    keys stay as they are.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    deal = max(PARTS, rows.rdd.getNumPartitions() // PARTITIONS)
    words = rows.mapInArrow(functools.partial(_placed_words, deal=deal), "part int, block bigint, numbers binary, words binary")
    encoded = words.repartition("part").sortWithinPartitions("part").mapInArrow(
        _encoded_words(spark.sparkContext.broadcast(ranks)), "block bigint, numbers binary, sizes binary, ids binary")
    texts = rows.mapInArrow(_placed_texts, f"block bigint, key {kind}, at binary")
    blocks = texts.groupBy("block").cogroup(encoded.groupBy("block"))
    if not decoded:
        return blocks.applyInArrow(_reassembled, f"key {kind}, ids array<int>").withColumnRenamed("key", key)
    tokens = _token_table(spark, ranks)

    def both_ways(texts: pa.Table, words: pa.Table) -> pa.Table:
        found = _reassembled(texts, words)
        return found.append_column("decoded", _decoded(found["ids"], tokens.value))

    return blocks.applyInArrow(both_ways, f"key {kind}, ids array<int>, decoded binary").withColumnRenamed("key", key)


def _token_table(spark: SparkSession, ranks: dict[bytes, int]) -> Broadcast:
    return spark.sparkContext.broadcast({rank: token for token, rank in ranks.items()})


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``encoded`` with the bytes its ids stand for, as ``decoded`` in place of ``ids``."""
    tokens = _token_table(encoded.sparkSession, ranks)
    others = [f for f in encoded.schema if f.name != ids]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in others), _decoded(part.column(ids), tokens.value)], names=[*(f.name for f in others), "decoded"])

    return encoded.mapInArrow(batches, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", decoded binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens does each document have, and do they decode to its text?"""
    return token_digests(table(spark, folder, "documents"))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode documents; (doc_id, n_tokens, ids_sha256, decoded_sha256) for each.

    ``path`` is a ``.tiktoken`` file; the default is the multilingual one in ``$TOKENIZER_DIR``.
    """
    ranks = read_ranks(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encode(docs, ranks, decoded=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
