"""Benchmark passages in training documents, found despite edits.

A passage with at most k edits keeps at least one of any k + 1 pieces of it unchanged. Each test
item is cut into that many pieces, an automaton finds all exact piece hits in a text, and around
each hit the edit distance to the whole item is computed with Myers' bit-parallel method.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table

#: One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 16
#: Shorter items are found only as whole words and without edits.
SHORTEST = 24
#: Items of fewer words don't remove a document: any text may hold them.
TELLING_WORDS = 3
#: Characters of test items that are sent to the executors at a time.
BLOCK = 2_000_000


def plain(text: str | None) -> str:
    """Small letters, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


def letter_masks(item: str) -> dict[str, int]:
    """For each character of an item, the bits of the positions where it stands."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    return dict(masks)


def least_distance(masks: dict[str, int], size: int, text: str) -> int:
    """Fewest edits between an item and any part of ``text``.

    One column of the edit table is kept as bits: where it rises and where it falls by one from
    a row to the next. The last row is the distance of the whole item to a part that ends here.
    """
    every, last = (1 << size) - 1, 1 << size - 1
    up, down, now, best = every, 0, size, size
    for c in text:
        same = masks.get(c, 0)
        level = ((same & up) + up ^ up) | same | down
        rise, fall = down | every & ~(level | up), up & level
        if rise & last:
            now += 1
        elif fall & last:
            now -= 1
            best = min(best, now)
        rise, fall = rise << 1, fall << 1
        up, down = every & (fall | ~(same | down | rise)), rise & (same | down) & every
    return best


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on beyond either end of a stretch of text."""
    beside = text[max(0, start - 1):start + 1], text[end - 1:end + 1]
    return not any(len(pair) == 2 and pair.isalnum() for pair in beside)


class Items:
    """Test items with an automaton over their pieces."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        self.items = [(key, text, len(text) // CHARACTERS_PER_EDIT if len(text) >= SHORTEST else 0, letter_masks(text)) for key, text in items]
        places = defaultdict(list)
        for i, (_, text, edits, _) in enumerate(self.items):
            cuts = [len(text) * p // (edits + 1) for p in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places[text[start:end]].append((i, end))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def found(self, text: str) -> Iterator[tuple[object, int]]:
        """(key, edits) of every item that occurs in a plain text within its budget."""
        hits = defaultdict(set)
        for end, places in self.pieces.iter(text):
            for i, offset in places:
                hits[i].add(end + 1 - offset)
        for i, starts in hits.items():
            key, item, edits, masks = self.items[i]
            if len(item) < SHORTEST:
                if any(_whole_words(text, start, start + len(item)) for start in starts):
                    yield key, 0
                continue
            if item in text:
                yield key, 0
                continue
            best, windows = edits + 1, []
            for start in sorted(starts):
                low, high = max(0, start - edits), start + len(item) + edits
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            for low, high in windows:
                best = min(best, least_distance(masks, len(item), text[low:high]))
            if best <= edits:
                yield key, best


def leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, edits) for every document and test item whose whole text it holds, nearly at least.

    Letter case and white space don't count. Test items are read in blocks of bounded size, and
    every block is searched in all documents. Null texts and items hold nothing. Repeated
    documents or items are reported as often as they occur. Items below ``SHORTEST`` characters
    must occur exactly, as whole words.
    """
    kinds = docs.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    rows = docs.select(docs[key], docs[text])

    def search(block: list[tuple[object, str]]) -> DataFrame:
        held = docs.sparkSession.sparkContext.broadcast(block)

        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = None
            for part in parts:
                items = items or Items(held.value)
                found = [(k, *hit) for k, t in zip(part.column(0), part.column(1)) for hit in items.found(plain(t.as_py()))]
                columns = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array([getattr(x, "as_py", lambda x=x: x)() for x in c], t) for c, t in zip(columns, types)], names=[key, item, "edits"])

        types = pa.schema([("k", _arrow(docs, key)), ("i", _arrow(benchmark, item)), ("e", pa.int32())]).types
        return stored(rows.mapInArrow(batches, f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, edits int"))

    blocks = _item_blocks(benchmark.select(benchmark[item], benchmark[item_text]))
    found = [search(block) for block in blocks]
    empty = docs.sparkSession.createDataFrame([], f"`{key}` {kinds[0]}, `{item}` {kinds[1]}, edits int")
    return reduce(DataFrame.unionByName, found, empty)


def _item_blocks(items: DataFrame, least_words: int = 1) -> Iterator[list[tuple[object, str]]]:
    """The items in lists of bounded size, as plain texts."""
    block, size = [], 0
    for key, text in items.toLocalIterator():
        words = plain(text)
        if words and words.count(" ") + 1 >= least_words:
            block.append((key, words))
            size += len(words)
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def _arrow(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text") -> DataFrame:
    """The documents that hold no test item, with all their columns, in one pass without a shuffle.

    Items of fewer than ``TELLING_WORDS`` words don't count. Null and empty texts stay.
    """
    for block in _item_blocks(benchmark.select(F.lit(None), benchmark[item_text]), TELLING_WORDS):
        docs = _apart_from(docs, text, block)
    return docs


def _apart_from(docs: DataFrame, text: str, block: list[tuple[object, str]]) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(block)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = None
        for part in parts:
            items = items or Items(held.value)
            yield part.filter(pa.array([next(items.found(plain(t.as_py())), None) is None for t in part.column(text)], pa.bool_()))

    return docs.mapInArrow(batches, docs.schema)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which test items?"""
    return leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
