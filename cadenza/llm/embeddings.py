"""Near-duplicate embeddings by NN-descent: a neighbour of a neighbour is likely a neighbour.

In every round each vector meets its nearest ones among those that fall on the same side of new
random planes, and all that share a neighbour with it. Links of at least the threshold connect
families, and a family once connected stays so. A vector keeps its best partners inside its family
and, in a list of their own, its best ones outside: however many links it has inside, it goes on
looking for other families to join. Rounds go on until no families merge and an audit finds enough
links known: a sample, drawn until enough families are in it, is compared with all vectors. A search
that misses its target fails. Then the members of each family are compared tile by tile, which
counts every link.

Equal vectors are one vector with a number of copies throughout, so that even a third of all rows
being copies of one vector adds no work.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.components import components
from cadenza.llm.storage import stored, table

#: Neighbours in a list, and independent sets of random planes in a round.
NEIGHBOURS, PLANES = 10, 4
#: Vectors compared with each other at the start, and per side of a tile at the end.
LEAF, TILE = 256, 512
#: Vectors audited at first and at most, and the linked families that make an audit sure.
AUDITED, MOST_AUDITED, FAMILIES = 200, 12_800, 50
#: The share of a family's links to be found, on average over families, and the most rounds.
RECALL, ROUNDS = 0.99, 8

_VECTOR = "id bigint, space bigint, vector array<float>"
_PARTNER = "a bigint, b bigint, near double, inside boolean"


def _runs(parts: Iterator[pa.RecordBatch], most: int | None = None) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with equal first columns, whole or in runs of at most ``most`` rows."""
    held: list[pa.RecordBatch] = []
    for part in parts:
        keys = part.column(0).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if held and held[-1].num_rows and len(keys) and held[-1].column(0)[-1].as_py() != keys[start]:
                yield pa.concat_batches(held)
                held = []
            while most and sum(x.num_rows for x in held) + end - start >= most:
                take = most - sum(x.num_rows for x in held)
                yield pa.concat_batches([*held, part.slice(start, take)])
                held, start = [], start + take
            if end > start:
                held.append(part.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _unit(vectors: pa.Array) -> np.ndarray:
    """Rows of equal length, in double precision, each divided by its length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def _pairs(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(near)], names=["a", "b", "near"])


def _best(ids: np.ndarray, roots: np.ndarray, near: np.ndarray, floors: tuple[np.ndarray, ...] | None = None) -> pa.RecordBatch:
    """Each row's best partners of a square table of cosines, outside its family and inside it.

    ``floors`` are the cosines that a partner outside and one inside must exceed, for each row.
    """
    np.fill_diagonal(near, -2)
    same, k = roots[:, None] == roots, min(NEIGHBOURS, len(ids) - 1)
    found = []
    for inside in (False, True) if k > 0 else ():
        side = np.where(same == inside, near, -2)
        a, b = np.repeat(np.arange(len(ids)), k), np.argpartition(-side, k - 1, axis=1)[:, :k].ravel()
        keep = side[a, b] > (floors[inside][a] if floors else -2)
        found.append((a[keep], b[keep], np.full(keep.sum(), inside)))
    a, b, inside = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0, bool))
    return _pairs(ids[a], ids[b], near[a, b]).append_column("inside", pa.array(inside))


def _leaf_partners(known: DataFrame, turn: int) -> DataFrame:
    """(a, b, near, inside): partners among about ``LEAF`` vectors on the same side of the round's random planes."""

    def sides(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            sizes = np.diff(part.column(2).offsets.to_numpy())
            for size in np.unique(sizes):
                rows = part.take(pa.array(np.flatnonzero(sizes == size)))
                unit = _unit(rows.column(2))
                for t in range(PLANES):
                    planes = np.random.default_rng([int(size), turn * PLANES + t]).normal(size=(int(size), 62))
                    code = ((unit @ planes > 0) << np.arange(61, -1, -1, dtype=np.int64)).sum(axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), t, np.int32)), pa.array(code), *rows.columns], names=["tree", "code", "id", "space", "vector", "root"])

    def leaves(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(parts, LEAF):
            unit = _unit(run.column(2))
            yield _best(run.column(1).to_numpy(), run.column(3).to_numpy(), unit @ unit.T)

    # Sorted by side, a leaf is a run of the order; a crowded side is simply several runs.
    order = known.select("id", "space", "vector", "root").mapInArrow(sides, f"tree int, code bigint, {_VECTOR}, root bigint").withColumn("key", F.xxhash64("tree", "space"))
    ordered = order.repartitionByRange("key", "code", "id").sortWithinPartitions("key", "code", "id")
    return ordered.select("key", "id", "vector", "root").mapInArrow(leaves, _PARTNER)


def _kept(lists: DataFrame) -> DataFrame:
    """Each vector's ``NEIGHBOURS`` best distinct partners inside its family, and as many outside."""
    rank = F.row_number().over(Window.partitionBy("a", "inside").orderBy(F.desc("near"), "b"))
    return stored(lists.groupBy("a", "b", "inside").agg(F.max("near").alias("near")).withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).drop("rank"))


def _met(lists: DataFrame, known: DataFrame) -> DataFrame:
    """(a, b, near, inside): better partners, after every vector has introduced its neighbours, either way, to each other."""
    rank = F.row_number().over(Window.partitionBy("hub", "inside").orderBy(F.desc("near"), "id"))
    back = lists.select(F.col("b").alias("hub"), F.col("a").alias("id"), "near", "inside").withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS)
    guests = lists.select(F.col("a").alias("hub"), F.col("b").alias("id")).union(back.select("hub", "id")).distinct()
    worst = lambda side: F.when(F.count_if(side) >= NEIGHBOURS, F.min(F.when(side, F.col("near")))).otherwise(-2.0)
    floors = lists.groupBy("a").agg(worst(~F.col("inside")).alias("outer"), worst(F.col("inside")).alias("inner"))
    floored = known.join(floors, F.col("id") == F.col("a"), "left").select(
        "id", "vector", "root", F.coalesce("outer", F.lit(-2.0)).alias("outer"), F.coalesce("inner", F.lit(-2.0)).alias("inner"))

    def meet(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(parts):
            if run.num_rows > 1:
                unit = _unit(run.column(2))
                yield _best(run.column(1).to_numpy(), run.column(3).to_numpy(), unit @ unit.T, (run.column(4).to_numpy(), run.column(5).to_numpy()))

    met = guests.join(floored, "id").select("hub", "id", "vector", "root", "outer", "inner").repartition("hub").sortWithinPartitions("hub")
    return met.mapInArrow(meet, _PARTNER)


def _rooted(vectors: DataFrame, roots: DataFrame) -> DataFrame:
    """The vectors with their family's root; one without links is its own."""
    return vectors.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))


def _refined(lists: DataFrame | None, vectors: DataFrame, roots: DataFrame, turn: int) -> DataFrame:
    """The lists after a round, with ``inside`` as the families in ``roots`` have it."""
    known = _rooted(vectors, roots)
    found = _leaf_partners(known, turn)
    if lists is not None:
        root = lambda end: known.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}"))
        lists = _kept(lists.drop("inside").join(root("a"), "a").join(root("b"), "b").select("a", "b", "near", F.expr("root_a = root_b").alias("inside")))
        found = found.unionByName(lists).unionByName(_met(lists, known))
    return _kept(found)


def _sample_links(known: DataFrame, size: int, least: float) -> DataFrame:
    """(a, own, other, n): how many links each of ``size`` vectors has to each family, from comparing it with all vectors."""
    drawn = known.select("id", "space", "vector", "root").orderBy(F.xxhash64("id")).limit(size).toArrow().combine_chunks()
    ids, space, root = (drawn[c].to_numpy() for c in ("id", "space", "root"))
    asked = {s: (ids[at], root[at], _unit(drawn["vector"].take(pa.array(at)).combine_chunks())) for s in np.unique(space) for at in [np.flatnonzero(space == s)]}

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            space = part.column(1).to_numpy()
            for s in np.unique(space):
                if s not in asked:
                    continue
                rows = part.take(pa.array(np.flatnonzero(space == s)))
                unit, (roots, place) = _unit(rows.column(2)), np.unique(rows.column(3).to_numpy(), return_inverse=True)
                for start in range(0, len(asked[s][0]), TILE):
                    a, own, queries = (x[start:start + TILE] for x in asked[s])
                    q, r = np.nonzero((queries @ unit.T >= least) & (a[:, None] != rows.column(0).to_numpy()))
                    met, n = np.unique(q * len(roots) + place[r], return_counts=True)
                    q, r = np.divmod(met, len(roots))
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a[q], own[q], roots[r], n)], names=["a", "own", "other", "n"])

    return stored(known.select("id", "space", "vector", "root").mapInArrow(compare, "a bigint, own bigint, other bigint, n bigint"))


def _families(vectors: DataFrame, least: float) -> DataFrame:
    """(node, root) of every vector that has links. Links that an audit finds are used too."""
    total, size = vectors.count(), AUDITED
    lists, joined = None, -1
    roots = vectors.select(F.col("id").alias("node"), F.col("id").alias("root"))
    for turn in range(ROUNDS):
        lists = _refined(lists, vectors, roots, turn)
        links = lists.where(F.col("near") >= least).select(F.col("a").alias("node"), F.col("b").alias("root"))
        roots = components(roots.unionByName(links), "node", "root")
        # Each merge of two families, or of a single vector with one, leaves one root less.
        before, joined = joined, roots.where("node <> root").count()
        if joined != before and turn < ROUNDS - 1:
            continue
        while True:
            audit = _sample_links(_rooted(vectors, roots), size, least)
            share = F.sum(F.when(F.col("own") == F.col("other"), F.col("n")).otherwise(0)) / F.sum("n")
            # Averaged over families, so that a large one doesn't hide small ones that were missed.
            shares = audit.groupBy("own", "a").agg(share.alias("share")).groupBy("own").agg(F.avg("share").alias("share"))
            n, recall = shares.agg(F.count("*"), F.avg("share")).first()
            if n >= FAMILIES or size >= min(total, MOST_AUDITED):
                break
            size = min(2 * size, MOST_AUDITED)
        if size >= total or n >= FAMILIES and recall >= RECALL:
            break
    else:
        if n and recall < RECALL:
            raise RuntimeError(f"after {ROUNDS} rounds, {recall:.1%} of the links of {size} audited vectors are found, not {RECALL:.0%}")
        warnings.warn(f"only {n} families are among {size} audited vectors of {total}: too few to tell which share of links is found")
    return components(roots.unionByName(audit.select(F.col("a").alias("node"), F.col("other").alias("root"))), "node", "root")


def _family_links(members: DataFrame, least: float) -> DataFrame:
    """(id, n_links) from (id, root, vector, copies): links to other vectors' copies within each family, tile by tile."""
    sizes = members.groupBy("root").agg(F.expr(f"CAST(ceil(count(*) / {TILE}) AS INT)").alias("tiles"))
    own = members.join(sizes, "root").withColumn("own", F.expr("CAST(pmod(xxhash64(id), tiles) AS INT)"))
    tiles = own.withColumn("other", F.explode(F.expr("sequence(0, tiles - 1)"))).select(
        F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "id", "vector", "root", "own", "other", "copies")

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(parts):
            ids, unit = run.column(1).to_numpy(), _unit(run.column(2))
            root, own, other, copies = (run.column(i).to_numpy() for i in (3, 4, 5, 6))
            near = (unit @ unit.T >= least) & (root[:, None] == root) & (own[:, None] == other) & (other[:, None] == own)
            np.fill_diagonal(near, False)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near @ copies)], names=["id", "n"])

    counted = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(count, "id bigint, n bigint")
    return counted.groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicates(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", least: float = 0.98) -> DataFrame:
    """(key, n_links, component_id, kept) per row of ``rows``.

    Vectors with equal, non-null labels and equal lengths are linked when their cosine, in double
    precision, is at least ``least``. A vector that is null or empty, has only zeros, or holds a
    null or a number that isn't finite has no links. An error is raised if the search misses links
    that an audit finds, and a warning given if links are too rare to audit. ``component_id`` is the smallest key
    reachable over links. Repeated rows are vectors of their own that link with each other. ``rows``
    is read twice.
    """
    sound = F.expr("label IS NOT NULL AND size(vector) > 0 AND forall(vector, x -> x IS NOT NULL AND abs(x) < CAST('Infinity' AS FLOAT)) AND exists(vector, x -> x <> 0)")
    # A vector is named by 128 bits of hashes; without a space it links with nothing.
    same = ["space", "h1", "h2"]
    all_rows = rows.select(rows[key].alias("key"), rows[vector].cast("array<float>").alias("vector"), rows[label].alias("label")).select(
        "key", "vector", F.when(sound, F.xxhash64("label", F.size("vector"))).alias("space"), F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(1), "vector").alias("h2"))
    distinct = stored(
        all_rows.where("space IS NOT NULL").groupBy(*same).agg(F.first("vector").alias("vector"), F.min("key").alias("least"), F.count("*").alias("copies"))
        .withColumn("id", F.monotonically_increasing_id()))
    vectors = distinct.select("id", "space", "vector")
    families = _families(vectors, least).withColumnRenamed("node", "id")
    links = _family_links(distinct.join(families, "id").select("id", "root", "vector", "copies"), least)
    named = distinct.join(families, "id").groupBy("root").agg(F.min("least").alias("component_id"))
    linked = families.join(named, "root").join(links, "id").select("id", "component_id", "n_links")
    known = distinct.join(linked, "id", "left").select(
        *same, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "least").alias("component_id"))
    return all_rows.select("key", *same).join(known, same, "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "key").alias("component_id"),
        F.col("key").eqNullSafe(F.coalesce("component_id", "key")).alias("kept"))


def embedding_families(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings are near copies of each other, within their label?"""
    return near_duplicates(table(spark, folder, "embeddings"))
