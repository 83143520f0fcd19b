"""Document quality by gradient-boosted trees over statistics of the text.

The trees are fitted by Spark on binned statistics of a bounded sample of labelled documents.
For scoring they are flattened into arrays, so that a batch of documents walks down all trees
together in a few numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table

#: About so many labelled documents are used to fit the trees.
TRAINING_ROWS = 20_000
TREES, DEPTH, BINS = 12, 4, 32


def _bytes(*ranges: str) -> np.ndarray:
    return np.array(sorted({b for r in ranges for b in r.encode()}))


_KINDS = (
    _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("abcdefghijklmnopqrstuvwxyz"), _bytes("0123456789"), _bytes(" \t"),
    _bytes("\n"), _bytes(".,;:"), _bytes("!?"), _bytes("|"), _bytes("\"#$%&'()*+-/<=>@[\\]^_`{}~"),
)


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a whole text's form, whatever its language.

    Word count, mean word length, shares of distinct words and lines, words per line, entropy of
    the bytes, and the shares of capitals, small letters, digits and kinds of marks. A null text
    counts as empty.
    """
    text = text or ""
    words, lines = text.split(), text.split("\n")
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    total = max(1, int(counts.sum()))
    share = counts[counts > 0] / total
    n = max(1, len(words))
    return [
        float(np.log1p(len(words))), len(text) / n, len(set(words)) / n, len(set(lines)) / len(lines),
        float(np.log1p(n / len(lines))), float(-(share * np.log2(share)).sum()),
        *(float(counts[kind].sum()) / total for kind in _KINDS),
    ]


class Trees(NamedTuple):
    """All nodes of all trees in one list; a leaf is its own left and right child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        at = np.tile(self.roots, (len(rows), 1))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(axis=1)))


def flatten(model: GBTClassificationModel) -> Trees:
    """The fitted trees as arrays, with each tree's weight in its leaves."""
    nodes: list[list[float]] = []

    def add(node, weight: float) -> int:
        i = len(nodes)
        nodes.append([0, 0.0, i, i, weight * node.prediction()])
        if node.subtreeDepth():
            nodes[i][:2] = node.split().featureIndex(), node.split().threshold()
            nodes[i][2:4] = add(node.leftChild(), weight), add(node.rightChild(), weight)
        return i

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, left, right, value = zip(*nodes)
    return Trees(np.array(roots), np.array(feature, int), np.array(threshold), np.array(left, int), np.array(right, int), np.array(value), DEPTH)


def _constant(score: float) -> Trees:
    zero = np.zeros(1, int)
    return Trees(zero, zero, np.zeros(1), zero, zero, np.array([np.log(score / (1 - score)) / 2]), 0)


def _classes(labels: DataFrame) -> tuple[int, int]:
    return tuple(labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first())


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Trees that tell label 1 from label 0, learned from about ``rows`` labelled documents.

    The sample is drawn by a hash of the key. Null labels and keys are ignored. Where only one
    label or none occurs, the score is the same for every document: the smoothed share of label 1.
    """
    known = labels.select(labels[key].alias("key"), labels[label].cast("int").alias("label")).where("key IS NOT NULL AND label IN (0, 1)")
    zeros, ones = _classes(known)
    if not zeros or not ones:
        return _constant((ones + 1) / (zeros + ones + 2))
    drawn = known.where(F.expr(f"pmod(xxhash64(key), 1000000) < {1_000_000 * rows / (zeros + ones)}"))
    texts = docs.select(docs[key].alias("key"), docs[text].alias("text")).join(drawn, "key")
    described = stored(_describe(texts, "label").select(array_to_vector("statistics").alias("features"), F.col("label").cast("double")))
    seen = _classes(described)
    if not all(seen):
        return _constant((seen[1] + 1) / (sum(seen) + 2))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=0.3, seed=1, cacheNodeIds=False)
    return flatten(trees.fit(described.coalesce(8)))


def _describe(docs: DataFrame, keep: str) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [statistics(x.as_py()) for x in part.column(0)]
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(found, pa.list_(pa.float64()))], names=[keep, "statistics"])

    return docs.select("text", keep).mapInArrow(batches, f"{keep} {docs.schema[keep].dataType.simpleString()}, statistics array<double>")


def score(docs: DataFrame, trees: Trees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) per row: how likely the text deserves label 1, from 0 to 1."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = np.array([statistics(x.as_py()) for x in part.column(1)]).reshape(part.num_rows, -1)
            scores = trees.score(found) if part.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], names=[key, "score"])

    return docs.select(docs[key], docs[text]).mapInArrow(batches, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, trees: Trees, text: str = "text") -> DataFrame:
    """The documents that score at least one half, with all their columns."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            if part.num_rows:
                yield part.filter(pa.array(trees.score(np.array([statistics(x.as_py()) for x in part.column(text)])) >= 0.5))

    return docs.mapInArrow(batches, docs.schema)


def held_out(key: str = "doc_id") -> F.Column:
    """True for the third of the documents whose labels are kept for measuring the classifier."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good is each document? Scores learned from the labels that aren't held out."""
    docs = table(spark, folder, "documents")
    trees = fit(docs, table(spark, folder, "labels").where(~held_out()))
    return score(docs, trees).select("doc_id", held_out().alias("held_out"), "score", F.expr("CAST(score >= 0.5 AS INT)").alias("predicted"))
