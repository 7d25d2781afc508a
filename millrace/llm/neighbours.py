"""Near-duplicate vectors by NN-descent over a neighbour graph.

Every vector has a list of its nearest known neighbours. Lists start from random
projections: vectors on the same side of random planes are compared within groups of
bounded size. Then each vector's neighbours are compared with one another, since
neighbours of neighbours tend to be close, until the lists stop improving. A sample
compared with all vectors audits the result; if too few of its vectors' links were
found, further projections are drawn.

A list that is full of close vectors hides more of them. Such vectors' lists are
enlarged to their whole group of linked vectors, which is counted block by block
and never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.graph import link_components
from millrace.session import materialise
from millrace.sources.tables import read_table

NEIGHBOURS = 8          # length of a neighbour list
GROUP = 64              # vectors compared at once
PROJECTIONS = 10        # groupings drawn at a time
COUNT_BLOCK = 512       # vectors of a linked group counted at once
AUDIT_VECTORS = 1000    # vectors in the first audit sample
AUDIT_LINKED = 400      # sampled vectors with links after which the audit ends
AUDIT_MOST = 50_000     # vectors after which it ends in any case
AUDIT_BYTES = 16 << 20  # most bytes of vectors sampled at a time
MIN_GAIN = 0.002        # refinement ends when lists improve by less than this share


def _unit(packed: list[bytes], kind: str) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), dtype=kind).astype(np.float64).reshape(len(packed), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pack(df: DataFrame, vec_id: str, vector: str, kind: str) -> DataFrame:
    """``id, packed`` of every row; ``packed`` is null where a vector cannot be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for values in batch.column(1).to_pylist():
                usable = bool(values) and None not in values
                array = np.array(values if usable else [0], dtype=kind)
                usable = usable and bool(np.isfinite(array).all()) and bool(array.any())
                packed.append((array + array.dtype.type(0)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())],
                                             ["id", "packed"])

    return df.select(F.col(vec_id).cast("long").alias("id"), vector).mapInArrow(
        run, "id long, packed binary")


def _projected(vectors: DataFrame, kind: str, draw: int, planes: int) -> DataFrame:
    """``id, packed, cells``: the side of random planes that a vector is on, per projection."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = _unit(batch.column(1).to_pylist(), kind)
            cells = []
            for i in range(PROJECTIONS):
                normals = np.random.default_rng([draw, i]).normal(size=(unit.shape[1], planes))
                sides = (unit @ normals > 0) @ (1 << np.arange(planes, dtype=np.int64))
                cells.append(sides * PROJECTIONS + i)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(np.stack(cells, axis=1).tolist(), pa.list_(pa.int64()))],
                ["id", "packed", "cells"])

    return vectors.select("id", "packed").mapInArrow(run, "id long, packed binary, cells array<long>")


def _compare_groups(groups: DataFrame, kind: str, threshold: float) -> DataFrame:
    """``a, b, cosine`` for the nearest others of each member of ``groups.members``.

    Also links each member to the first one within the threshold, so that a dense group
    stays connected whatever its lists show.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]]
            for members in batch.column(0).to_pylist():
                ids = np.array([m["id"] for m in members])
                unit = _unit([m["packed"] for m in members], kind)
                cosine = unit @ unit.T
                np.fill_diagonal(cosine, -2)
                k = min(NEIGHBOURS, len(ids) - 1)
                near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
                first = np.argmax(cosine >= threshold, axis=1)
                rows = np.concatenate([np.repeat(np.arange(len(ids)), k), np.arange(len(ids))])
                columns = np.concatenate([near.ravel(), first])
                real = cosine[rows, columns] > -2
                rows, columns = rows[real], columns[real]
                for column, values in zip(found, (ids[rows], ids[columns], cosine[rows, columns])):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found],
                                             ["a", "b", "cosine"])

    return groups.filter(F.size("members") > 1).select("members").mapInArrow(
        run, "a long, b long, cosine double")


def _first_lists(vectors: DataFrame, kind: str, draw: int, count: int, threshold: float) -> DataFrame:
    planes = max(1, int(np.log2(max(2, count / (GROUP / 2)))))
    placed = materialise(_projected(vectors, kind, draw, planes), "vector-cells")
    entries = placed.select("id", "packed", F.explode("cells").alias("cell"))
    sizes = materialise(entries.groupBy("cell").agg(F.ceil(F.count("*") / GROUP).alias("parts")),
                        "cell-sizes")
    groups = (entries.join(sizes, "cell")
              .groupBy("cell", F.pmod(F.xxhash64(F.lit(draw), "id"), "parts").alias("part"))
              .agg(F.collect_list(F.struct("id", "packed")).alias("members")))
    return _compare_groups(groups, kind, threshold)


def _nearest(pairs: DataFrame, most: int) -> DataFrame:
    """The ``most`` nearest neighbours of each vector."""
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return (pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most).drop("rank"))


def _neighbours_of_neighbours(lists: DataFrame, vectors: DataFrame, kind: str,
                              threshold: float) -> DataFrame:
    """Compare the vectors that list each vector, or are in its list, with one another."""
    both = lists.unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    around = _nearest(both, 2 * NEIGHBOURS).select("a", F.col("b").alias("id"))
    around = around.unionByName(lists.select("a", F.col("a").alias("id")).distinct())
    groups = (around.join(vectors.select("id", "packed"), "id").groupBy("a")
              .agg(F.collect_list(F.struct("id", "packed")).alias("members")))
    return _compare_groups(groups, kind, threshold)


def _count_links(vectors: DataFrame, groups: DataFrame, kind: str, threshold: float) -> DataFrame:
    """``id, n_links``: how many vectors of its linked group each vector is close to.

    ``vectors`` has a number of equal rows ``n``. A group is cut into blocks and every
    block meets every other, so no task holds more than two blocks.
    """
    members = (vectors.join(groups, F.col("id") == F.col("vertex"))
               .withColumn("blocks", F.ceil(F.col("size") / COUNT_BLOCK).cast("int"))
               .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    entry = F.struct("id", "packed", "n").alias("entry")
    left = members.select("component", F.col("block").alias("x"), F.col("other").alias("y"),
                          F.lit(True).alias("asks"), entry)
    right = members.select("component", F.col("other").alias("x"), F.col("block").alias("y"),
                           F.lit(False).alias("asks"), entry)
    pairs = left.unionByName(right).groupBy("component", "x", "y").agg(
        F.collect_list(F.when(F.col("asks"), F.col("entry"))).alias("left"),
        F.collect_list(F.when(~F.col("asks"), F.col("entry"))).alias("right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column(0), batch.column(1)):
                left, right = left.as_py(), right.as_py()
                if left and right:
                    close = _unit([m["packed"] for m in left], kind) @ \
                        _unit([m["packed"] for m in right], kind).T >= threshold
                    counts = close @ np.array([m["n"] for m in right], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([m["id"] for m in left], pa.int64()), pa.array(counts, pa.int64())],
                        ["id", "n_links"])

    return (pairs.select("left", "right").mapInArrow(run, "id long, n_links long")
            .groupBy("id").agg(F.sum("n_links").alias("n_links")))


def _linked_sample(vectors: DataFrame, count: int, kind: str, threshold: float) -> DataFrame:
    """``id, n, others`` of random vectors that are close to a different one.

    ``others`` counts the rows of those different vectors, from a comparison with all.
    Where few vectors are close to another, more are drawn, up to ``AUDIT_MOST``, so the
    comparison grows in proportion to the table.
    """
    spark = vectors.sparkSession
    place = F.xxhash64(F.lit("audit"), "id")
    linked: list[tuple[int, int, int]] = []
    start, share, compared = 0, min(1.0, AUDIT_VECTORS / max(1, count)), 0
    while len(linked) < AUDIT_LINKED and start < 1 << 64 and compared < AUDIT_MOST:
        end = min(1 << 64, start + max(1, int(share * (1 << 64))))
        sample = vectors.filter(place.between(start - (1 << 63), end - 1 - (1 << 63))).select(
            "id", "packed", "n").collect()
        start, compared = end, compared + len(sample)
        if not sample:
            continue
        shared = spark.sparkContext.broadcast(([r.id for r in sample], [bytes(r.packed) for r in sample]))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, packed = shared.value
            asked, total = _unit(packed, kind), np.zeros(len(ids), np.int64)
            for batch in batches:
                if batch.num_rows:
                    unit, n = _unit(batch.column(0).to_pylist(), kind), batch.column(1).to_numpy()
                    for i in range(0, len(ids), COUNT_BLOCK):
                        total[i:i + COUNT_BLOCK] += (asked[i:i + COUNT_BLOCK] @ unit.T >= threshold) @ n
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total)], ["id", "real"])

        real = dict(vectors.select("packed", "n").mapInArrow(run, "id long, real long")
                    .groupBy("id").agg(F.sum("real")).collect())
        shared.unpersist()
        linked += [(r.id, r.n, real[r.id] - r.n) for r in sample if real[r.id] > r.n]
        # Larger draws need fewer passes over all vectors, up to what a task can hold.
        share = min(2 * share, AUDIT_BYTES / len(sample[0].packed) / count)
    return spark.createDataFrame(linked, "id long, n long, others long")


def _recall(sample: DataFrame, counts: DataFrame) -> float:
    """Share of its links that were found for a sampled vector, on average.

    Each vector weighs the same, so a large group cannot hide that small ones are missed.
    """
    found = F.coalesce(F.col("n_links") - F.col("n"), F.lit(0)) / F.col("others")
    mean = sample.join(counts, "id", "left").agg(F.avg(found)).first()[0]
    return 1.0 if mean is None else mean


def near_vectors(df: DataFrame, vec_id: str, vector: str, threshold: float,
                 min_recall: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``df``.

    Vectors are linked if their cosine, in double precision, is at least ``threshold``.
    ``n_links`` counts the others linked directly, ``component_id`` is the smallest id
    reachable, and ``kept`` marks the row with that id. Rows whose vector is null, empty,
    zero, or has null or non-finite components link with nothing. Ids are whole numbers;
    vectors have one length. Equal vectors are compared once. The search repeats with new
    projections until sampled vectors have ``min_recall`` of their links on average.
    """
    kind = "<f4" if "float" in df.select(vector).schema[0].dataType.simpleString() else "<f8"
    rows = materialise(_pack(df, vec_id, vector, kind), "vector-rows")
    vectors = materialise(rows.filter("packed IS NOT NULL").groupBy("packed").agg(
        F.min("id").alias("id"), F.count("*").alias("n")), "vectors")
    count, draw = vectors.count(), 0
    sample = _linked_sample(vectors, count, kind, threshold)
    lists = links = None
    while True:
        found = materialise(_first_lists(vectors, kind, draw, count, threshold), "vector-pairs")
        total = 0.0
        while True:
            close = found.filter(F.col("cosine") >= threshold).select("a", "b")
            links = close if links is None else links.unionByName(close)
            known = found if lists is None else found.unionByName(lists)
            lists = materialise(_nearest(known, NEIGHBOURS), "vector-lists")
            reached = lists.agg(F.sum(F.col("cosine") + 1)).first()[0] or 0.0
            if reached <= total * (1 + MIN_GAIN):
                break
            total = reached
            found = materialise(_neighbours_of_neighbours(lists, vectors, kind, threshold), "vector-pairs")
        groups = materialise(link_components(links, "a", "b"), "vector-groups")
        counts = materialise(_count_links(vectors, groups, kind, threshold), "vector-counts")
        if _recall(sample, counts) >= min_recall:
            break
        draw += 1
    named = materialise(
        vectors.join(groups, F.col("id") == F.col("vertex"), "left").join(counts, "id", "left")
        .select("packed", F.coalesce("component", "id").alias("component_id"),
                (F.coalesce("n_links", "n") - 1).alias("n_links")), "vector-names")
    return rows.join(named, "packed", "left").select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, over all rows."""
    return near_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]),
                        "vec_id", "embedding", threshold=0.9)
