"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints are compared only if they could be close. Each half of a fingerprint
is cut into 16 segments of two bits, once from its first bit and once from its second,
and mapped to the numbers of set bits in the segments of both cuts. One changed bit
moves the point by one step in each cut, so the Manhattan distance of two points within
a cut never exceeds the number of differing bits. If at most four bits differ, the first halves differ by at most two or the second by at most one. A
fingerprint is therefore entered in the grid cells of its halves and of their one-bit
changes, such that close ones always meet in one; those that meet are then checked on
all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.texts import annotate, utf8
from millrace.operators.graph import link_components
from millrace.session import materialise
from millrace.sources.tables import read_table

HASH_SEED = 42
GRID_BITS = 4
BYTE_LANES = np.uint64(0x0101010101010101)
HALF = 0xFFFFFFFF
EVEN_BITS = 0x55555555

# Comparing within a cell costs its size for each member. Beyond this size it is cheaper
# to enter its members under all fingerprints that differ in up to two bits.
CROWDED = 256

# Cells with too many members for one task are found among one in so many fingerprints.
SAMPLED = 16


def fingerprint(text: bytes, words: int) -> int:
    """64-bit SimHash of the text's shingles, as a signed integer.

    A bit is set if more than half of the shingles' hashes have it. A text with
    fewer words than a shingle is one shingle; without any word the result is 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    if len(tokens) <= words:
        hashes = np.array([xxhash.xxh64_intdigest(joined, HASH_SEED)], dtype=np.uint64)
    else:
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
        digest = xxhash.xxh64_intdigest
        spans = zip(starts[:len(tokens) - words + 1].tolist(), ends[words - 1:].tolist())
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
    counts = np.empty((8, 8), np.int64)
    blocks = np.arange(0, len(hashes), 255)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & BYTE_LANES
        counts[:, bit] = np.add.reduceat(lanes, blocks).view(np.uint8).reshape(-1, 8).sum(0)
    majority = 2 * counts.ravel() > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every row; a null text counts as empty."""
    return annotate(docs, [doc_id], utf8(text), {"fingerprint": "long"},
                    lambda: lambda utf8: (fingerprint(utf8, words),))


def _counts(half: Column) -> Column:
    """Numbers of set bits in the 16 segments of 32 bits, two bits for each number."""
    return half.bitwiseAND(F.lit(EVEN_BITS)) + \
        F.shiftrightunsigned(half, 1).bitwiseAND(F.lit(EVEN_BITS))


def _cell(side: int, half: Column) -> Column:
    """The grid cell of half a fingerprint: its bit counts under both cuts."""
    rotated = F.shiftrightunsigned(half, 1) + F.shiftleft(half.bitwiseAND(F.lit(1)), 31)
    return F.xxhash64(F.lit(side), _counts(half), _counts(rotated))


def _changed(half: Column) -> Column:
    """The 32 values that differ from ``half`` in one bit."""
    return F.array(*[half.bitwiseXOR(F.lit(1 << bit)) for bit in range(32)])


def _cells(prints: DataFrame) -> DataFrame:
    """``cell, fp`` for each grid cell a fingerprint is entered in.

    First halves up to two bits apart share one of themselves or their one-bit changes.
    Second halves with an even number of set bits enter their own cell and the others
    those of their changes, which is enough for halves up to one bit apart.
    """
    low, high = F.col("fp").bitwiseAND(F.lit(HALF)), F.shiftrightunsigned("fp", 32)
    near_low = F.concat(F.array(low), _changed(low))
    near_high = F.when(F.bit_count(high) % 2 == 0, F.array(high)).otherwise(_changed(high))
    return prints.select("fp", F.explode(F.concat(
        F.transform(near_low, lambda half: _cell(0, half)),
        F.transform(near_high, lambda half: _cell(1, half)))).alias("cell"))


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """One link fewer than members for each group of ``prints`` that close pairs connect.

    A fingerprint is compared only with those that no link has reached yet.
    """
    waiting = prints
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached:
            one = reached.pop()
            near = np.bitwise_count((waiting ^ one).view(np.uint64)) <= max_bits
            for other in waiting[near]:
                yield int(one), int(other)
            reached.extend(waiting[near])
            waiting = waiting[~near]


def _links_within(cells: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect the close fingerprints of each cell."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for cell in batch.column(0)
                     for link in spanning_links(cell.values.to_numpy(zero_copy_only=False), max_bits)]
            a, b = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return cells.groupBy("cell").agg(F.sort_array(F.collect_list("fp")).alias("fps")) \
        .select("fps").mapInArrow(run, "a long, b long")


def _links_by_middle(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints up to four bits apart, without comparing any.

    Two such fingerprints have one between them that differs from both in up to two bits,
    and all that share one differ in up to four. Each is entered under 2,081 of them,
    however many are close.
    """
    one_bit = F.array(F.lit(0), *[F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)])
    middles = (prints.select("fp", F.posexplode(one_bit).alias("bit", "change"))
               .select("fp", F.explode(F.transform(
                   F.slice(one_bit, F.when(F.col("bit") == 0, 1).otherwise(F.col("bit") + 2), F.lit(65)),
                   lambda other: F.col("fp").bitwiseXOR(F.col("change")).bitwiseXOR(other))).alias("middle")))
    # At most 2,081 fingerprints share a middle, so a window over them stays small.
    hub = F.min("fp").over(Window.partitionBy("middle"))
    return middles.select(F.col("fp").alias("a"), hub.alias("b")).filter("a <> b").distinct()


def close_fingerprints(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``prints`` has distinct ``fp``. The links of a cell connect its close members without
    listing their pairs. Members of cells with more than ``crowded`` members are
    linked by the fingerprints between them, so no cell's work grows with its square.
    """
    if max_bits > GRID_BITS:
        raise ValueError(f"the grid finds fingerprints up to {GRID_BITS} bits apart")
    cells = _cells(prints)
    # A cell that is crowded in a sample is so in full. Members of such cells are set apart first,
    # so the others can be shuffled once, each cell to one task.
    some = _cells(prints.filter(F.pmod(F.xxhash64("fp"), F.lit(SAMPLED)) == 0))
    packed = materialise(some.groupBy("cell").agg(F.count("*").alias("size"))
                         .filter(F.col("size") > crowded).select("cell"), "simhash-packed")
    size = F.count("*").over(Window.partitionBy("cell"))
    members = materialise(cells.join(packed, "cell", "left_anti").withColumn("size", size)
                          .filter("size > 1"), "simhash-members")
    links = _links_within(members.filter(F.col("size") <= crowded), max_bits)
    crowd = materialise(cells.join(packed, "cell", "left_semi").select("fp").unionByName(
        members.filter(F.col("size") > crowded).select("fp")).distinct(), "simhash-crowd")
    if crowd.isEmpty():
        return links
    between = _links_by_middle(crowd).filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    return links.unionByName(between)


def near_copies(docs: DataFrame, doc_id: str, text: str, words: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. Texts without a word
    have fingerprint zero and are linked like any others. ``fingerprint`` has 16
    lowercase hexadecimal digits.
    """
    rows = materialise(fingerprints(docs, doc_id, text, words).toDF("id", "fp"), "simhash-rows")
    prints = materialise(
        rows.groupBy("fp").agg(F.min("id").alias("first")), "simhash-prints")
    found = link_components(close_fingerprints(prints, max_bits), "a", "b")
    grouped = materialise(
        prints.join(found, F.col("fp") == F.col("vertex"), "left")
        .select("fp", "first", F.coalesce("component", "fp").alias("root")), "simhash-groups")
    smallest = materialise(grouped.groupBy("root").agg(F.min("first").alias("component_id")),
                           "simhash-smallest")
    named = materialise(grouped.join(smallest, "root").select("fp", "component_id"), "simhash-named")
    return rows.join(named, "fp").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        "component_id")


def drop_copies(docs: DataFrame, doc_id: str, text: str, words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` without near copies: exactly one of each linked group stays.

    It is the row with the smallest id, missing ids last, and of equal ids the one whose
    text has the smallest hash. Rows that are equal in both count as copies too.
    """
    kind = docs.schema[doc_id].dataType
    # Under one name, the columns of docs cannot clash with others.
    packed = docs.select(
        F.struct(F.col(doc_id).isNull().alias("missing"),
                 F.coalesce(doc_id, F.lit(0).cast(kind)).alias("id"),
                 F.xxhash64(text).alias("hash")).alias("key"),
        F.col(text).alias("text"), F.struct("*").alias("row"))
    copies = near_copies(packed.select("key", "text"), "key", "text", words, max_bits)
    first = materialise(copies.filter("key = component_id").select("key").distinct(), "simhash-first")
    # The same join at every size: the texts are shuffled once, against a side of ids.
    return (packed.select("key", "row").join(first.hint("shuffle_hash"), "key")
            .dropDuplicates(["key"]).select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: 4-word shingles, at most 4 differing bits."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return near_copies(docs, "doc_id", "text", words=4, max_bits=4)
