"""Place rows in shards by descending a weighted tree of regions, racks and shards.

At each node every child draws a number from a hash of the row's id and the child's
name, scaled by the child's weight, and the best draw wins. The draws of other
children do not change when one child's weight does, so rows move only out of or
into subtrees whose weights changed. New capacity opens a region of its own, so
growing by a shard moves rows into that shard only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.texts import utf8
from millrace.session import materialise
from millrace.sources.tables import read_table


@dataclass(frozen=True)
class Node:
    """A region, rack or shard. A leaf has a shard number and a weight of its own."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    leaf_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.leaf_weight

    @property
    def n_shards(self) -> int:
        return sum(c.n_shards for c in self.children) if self.children else 1


def shard_tree(regions: int, racks: int, shards: int) -> Node:
    """A tree of equal shards, numbered from 0: ``regions`` x ``racks`` x ``shards``."""
    def region(r: int) -> Node:
        return Node(f"region{r}", tuple(
            Node(f"region{r}/rack{k}", tuple(
                Node(f"region{r}/rack{k}/shard{n}", shard=n)
                for n in range((r * racks + k) * shards, (r * racks + k + 1) * shards)))
            for k in range(racks)))
    return Node("root", tuple(region(r) for r in range(regions)))


def grown(tree: Node, weight: float = 1.0) -> Node:
    """The tree with one more shard, in a new region."""
    n, region = tree.n_shards, f"region{len(tree.children)}"
    leaf = Node(f"{region}/rack0/shard{n}", shard=n, leaf_weight=weight)
    return Node(tree.name, (*tree.children, Node(region, (Node(f"{region}/rack0", (leaf,)),))))


def _draw(key: Column, node: Node) -> Column:
    """An exponential draw with the node's weight as its rate; the smallest one wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(node.name), key), 11) + F.lit(0.5)) \
        / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(node.weight)


def _winner(key: Column, children: tuple[Node, ...], first: int) -> Column:
    """Position in the next level of the child with the best draw."""
    draws = [F.struct(_draw(key, child).alias("draw"), F.lit(first + i).alias("at"))
             for i, child in enumerate(children)]
    return F.array_min(F.array(*draws))["at"] if len(draws) > 1 else F.lit(first)


def add_shard(df: DataFrame, key: str, tree: Node, column: str = "shard") -> DataFrame:
    """``df`` with the shard number of each row's ``key`` in ``column``.

    Only the key and the tree decide. Rows with equal keys, or null ones, share a
    shard. Each level costs one draw per child of the node the row is in. An
    existing column of that name is replaced.
    """
    level = (tree,)
    df = df.withColumn(column, F.lit(0))
    while any(node.children for node in level):
        below: list[Node] = []
        chosen = F
        for i, node in enumerate(level):
            children = node.children or (node,)
            chosen = chosen.when(F.col(column) == i, _winner(F.col(key), children, len(below)))
            below += children
        df, level = df.withColumn(column, chosen), tuple(below)
    return df.withColumn(column, F.element_at(
        F.array(*[F.lit(node.shard) for node in level]), F.col(column) + 1))


def add_slot(df: DataFrame, key: str, shard: str = "shard", column: str = "slot",
             blocks: int = 64) -> DataFrame:
    """``df`` with each row's position in its shard, gapless from 0.

    A shard is numbered in ``blocks`` parts by a hash of the key, so no task sorts a
    whole shard: positions within a part, plus the rows of the parts before it.
    """
    # Under one name, the columns of df cannot clash with others.
    packed = df.select(F.col(key).alias("key"), F.col(shard).alias("shard"),
                       F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(blocks)).cast("int").alias("block"),
                       F.struct(*[c for c in df.columns if c != column]).alias("row"))
    counted = materialise(packed.groupBy("shard", "block").agg(F.count("*").alias("n")), "shard-blocks")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counted.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("key"))
    # One row per shard and block: the broadcast side is bounded by the tree, not by the data.
    return (packed.withColumn("within", within - 1).join(F.broadcast(starts), ["shard", "block"])
            .select("row.*", (F.col("within") + F.col("start")).alias(column)))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a tree of 2 regions x 2 racks x 4 shards,
    and its shard after one more has been added."""
    tree = shard_tree(2, 2, 4)
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.octet_length(utf8("text")) + 1).cast("long").alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = add_slot(add_shard(docs, "doc_id", tree), "doc_id")
    return add_shard(placed, "doc_id", grown(tree), "grown_shard")
