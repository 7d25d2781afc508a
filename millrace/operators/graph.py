"""Graph search over link tables and membership tables.

The film graph links two actors when both are credited on one title. It is
kept as a membership table ``(vertex, group)`` instead of an actor pair list:
a title with ``m`` actors is ``m`` rows, not ``m^2`` pairs, so a hot title
cannot blow up the data.

The searches iterate joins and aggregations until nothing is left to do. Each
step is written to the shared work folder and read back. That cuts the lineage,
and every join then has two plain inputs, so adaptive execution splits a hot
vertex or a hot title over several tasks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.session import discard, materialise


def _shuffled_rank(vertex: Column, turn: int) -> Column:
    """Vertices in an order that is random and new each turn, yet reproducible."""
    return F.struct(F.xxhash64(F.lit(turn), vertex).alias("rank"), vertex.alias("v"))


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``vertex, component, size`` for every vertex that has a link to another.

    ``component`` is the smallest vertex reachable. Links have no direction;
    repeated links, self-links and links with a null end are ignored.

    Each turn every vertex merges into the lowest vertex among itself and its
    neighbours, in an order drawn anew, and then into that vertex's own choice.
    Links are rewritten between the merged vertices and those inside one are
    dropped. A random order keeps chains of choices short, so a constant share
    of the vertices goes each turn, whatever the shape of the graph.
    """
    open_links = materialise(
        links.select(F.col(left).alias("a"), F.col(right).alias("b"))
        .filter(F.col("a") != F.col("b")).distinct(), "links")
    labels = open_links.select(F.col("a").alias("vertex"), F.col("a").alias("root")).limit(0)
    turn, used = 0, [open_links]
    while not open_links.isEmpty():
        both = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        choice = materialise(
            both.groupBy("a").agg(F.min(_shuffled_rank(F.col("b"), turn)).alias("low"))
            .select("a", F.least("low", _shuffled_rank(F.col("a"), turn))["v"].alias("to")),
            "choices")
        merged = materialise(
            choice.alias("x").join(choice.alias("y"), F.col("x.to") == F.col("y.a"))
            .select(F.col("x.a").alias("a"), F.col("y.to").alias("to")), "merged")
        if turn == 0:
            labels = merged.select(F.col("a").alias("vertex"), F.col("to").alias("root"))
        else:
            labels = (labels.join(merged, F.col("root") == F.col("a"), "left")
                      .select("vertex", F.coalesce("to", "root").alias("root")))
        open_links = materialise(
            open_links.join(merged.select("a", F.col("to").alias("from_a")), "a")
            .join(merged.select(F.col("a").alias("b"), F.col("to").alias("from_b")), "b")
            .filter(F.col("from_a") != F.col("from_b"))
            .select(F.col("from_a").alias("a"), F.col("from_b").alias("b")).distinct(), "links")
        used += [choice, merged, open_links]
        turn += 1
    labels = materialise(labels, "labels")
    discard(*used)
    roots = materialise(labels.groupBy("root").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")), "roots")
    return labels.join(roots, "root").select("vertex", "component", "size")


def connected_components(df: DataFrame, vertex: str, group: str) -> DataFrame:
    """``vertex, component, size`` where vertices are linked by sharing a group.

    ``component`` is the smallest vertex of the component. A group is kept as a
    star: each member is linked to the group's smallest vertex only.
    """
    members = materialise(
        df.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct(), "members")
    hubs = materialise(members.groupBy("g").agg(F.min("v").alias("hub")), "hubs")
    found = link_components(members.join(hubs, "g"), "v", "hub")
    return (members.select("v").distinct()
            .join(found, F.col("v") == F.col("vertex"), "left")
            .select(F.col("v").alias(vertex), F.coalesce("component", "v").alias("component"),
                    F.coalesce("size", F.lit(1)).alias("size")))


def distances_from(df: DataFrame, vertex: str, group: str, source: str) -> DataFrame:
    """``vertex, distance``: fewest links from ``source`` for every reachable vertex.

    Breadth-first search, one level per turn: the groups of the last level that
    are not yet expanded, then their vertices that are not yet reached. Each
    group and each vertex is written once, with its level. Empty when the source
    has no membership.
    """
    members = materialise(
        df.select(F.col(vertex).alias("v"), F.col(group).alias("g")).distinct(), "members")
    levels = [materialise(members.filter(F.col("v") == F.lit(source)).select("v").distinct()
                          .withColumn("distance", F.lit(0)), "level")]
    expanded: list[DataFrame] = []
    while not levels[-1].isEmpty():
        groups = levels[-1].join(members, "v").select("g").distinct()
        if expanded:
            groups = groups.join(reduce(DataFrame.unionByName, expanded), "g", "left_anti")
        expanded.append(materialise(groups, "expanded"))
        reached = reduce(DataFrame.unionByName, levels).select("v")
        levels.append(materialise(
            expanded[-1].join(members, "g").select("v").distinct()
            .join(reached, "v", "left_anti").withColumn("distance", F.lit(len(levels))), "level"))
    return (reduce(DataFrame.unionByName, levels)
            .select(F.col("v").alias(vertex), "distance"))


def two_sided_rank(links: DataFrame, left: str, right: str, damping: float = 0.85,
                   tolerance: float = 1e-4) -> tuple[DataFrame, DataFrame]:
    """Importance of the nodes on both sides of a graph: ``<left>, n_links, score`` and
    ``<right>, n_links, score``.

    A node's score is ``(1 - damping)`` shared by all nodes, plus ``damping`` times what its
    neighbours pass on, each an equal part of its own score per link. Repeated links count
    once. The sides are updated in turn, each from the other's newest scores and a little
    beyond the value they give (successive over-relaxation). On a two-sided graph this
    shrinks the error to about a third in every turn. It ends when no score changes by more
    than ``tolerance`` of itself.

    Links travel as pairs of numbers. Their joins have two written sides, so the links of
    one hot node are split over several tasks and added up before they are shuffled.
    """
    pairs = materialise(links.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct(), "pairs")
    named = {side: materialise(pairs.groupBy(side).agg(F.count("*").alias("n_links"))
                               .withColumn("id", F.monotonically_increasing_id()), "nodes") for side in "lr"}
    edges = materialise(pairs.join(named["l"].select("l", F.col("id").alias("l_id")), "l")
                        .join(named["r"].select("r", F.col("id").alias("r_id")), "r").select("l_id", "r_id"), "edges")
    n_nodes = sum(nodes.count() for nodes in named.values())
    n_edges = edges.count()
    # Scores are kept per link of their node. In the first state all links pass on the same.
    state = {side: nodes.select("id", "n_links", F.lit(0.5 / max(n_edges, 1)).alias("part"), F.lit(1.0).alias("change"))
             for side, nodes in named.items()}
    beyond = 2 / (1 + math.sqrt(1 - damping ** 2))
    change = 1.0 if n_edges else 0.0
    while change > tolerance:
        for side, other in ("rl", "lr"):
            given = (edges.join(state[other].select(F.col("id").alias(f"{other}_id"), "part"), f"{other}_id")
                     .groupBy(F.col(f"{side}_id").alias("id")).agg(F.sum("part").alias("given")))
            fresh = ((1 - damping) / n_nodes + damping * F.col("given")) / F.col("n_links")
            before = state[side]
            state[side] = materialise(
                before.drop("change").join(given, "id").select(
                    "id", "n_links", (F.col("part") + beyond * (fresh - F.col("part"))).alias("part"),
                    (F.abs(fresh - F.col("part")) / fresh).alias("change")), "scores")
            discard(before)
        change = max(nodes.agg(F.max("change")).first()[0] for nodes in state.values())
    scored = [named[side].join(state[side].select("id", "part"), "id")
              .select(F.col(side).alias(column), "n_links", (F.col("part") * F.col("n_links")).alias("score"))
              for side, column in (("l", left), ("r", right))]
    discard(pairs, edges)
    return scored[0], scored[1]
