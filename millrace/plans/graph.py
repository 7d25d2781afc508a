"""Searches over the actor graph: actors are linked when credited on the same title.

The graph is the membership table ``(actor, movie)`` of well-formed credit
lines with a non-empty actor; titles compare as exact text and an empty
title is a title like any other. See :mod:`millrace.operators.graph`.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.graph import connected_components, distances_from, two_sided_rank
from millrace.plans.credits import credit_lines
from millrace.session import materialise, setting
from millrace.sources.records import well_formed_credits

SOURCE_ACTOR = "Varenthol, Ada (I)"
# One task holds a sketch of about 4 KB for each actor of a block.
ACTORS_PER_BLOCK = 8192


def actor_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """``actor, movie`` of well-formed credit lines with a non-empty actor."""
    credits = well_formed_credits(credit_lines(spark, data_dir))
    return credits.filter(F.col("actor") != F.lit("")).select("actor", "movie")


def actor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per actor: its component (smallest actor name in it) and the component size."""
    return connected_components(actor_memberships(spark, data_dir), "actor", "movie")


def actor_separation(spark: SparkSession, data_dir: str,
                     source: str = SOURCE_ACTOR) -> DataFrame:
    """Degrees of separation from ``source`` for every actor reachable from it."""
    return distances_from(actor_memberships(spark, data_dir), "actor", "movie", source)


def casts_by_block(members: DataFrame, blocks: int, lg_config_k: int = 12) -> DataFrame:
    """``block, actors, cast``: per title and block of actors, those of the title's actors
    that are in the block, and the sketch of its whole cast."""
    sketches = materialise(members.groupBy("movie").agg(
        F.hll_sketch_agg("actor", lg_config_k).alias("cast")), "cast-sketches")
    block = F.pmod(F.xxhash64("actor"), F.lit(blocks)).cast("int").alias("block")
    parts = members.groupBy("movie", block).agg(F.collect_list("actor").alias("actors"))
    return parts.join(sketches, "movie").select("block", "actors", "cast")


def actor_costar_counts(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Estimated number of distinct co-stars per actor, without listing actor pairs.

    Each title gets one HyperLogLog sketch of its actors; each actor's
    sketches are unioned over its titles and the estimate, minus the actor
    itself, is the number of distinct co-stars. Small casts are
    counted exactly (the sketch keeps exact values below its capacity);
    large ones within about 1.6% (``lg_config_k=12``). Actors are divided into
    blocks, and a title's sketch is sent once to each block that has actors of its
    cast, not to each of these actors.
    """
    members = materialise(actor_memberships(spark, data_dir).distinct(), "cast-members")
    n_actors = members.agg(F.approx_count_distinct("actor")).first()[0]
    blocks = max(spark.sparkContext.defaultParallelism, math.ceil(n_actors / ACTORS_PER_BLOCK))
    sent = casts_by_block(members, blocks, lg_config_k).repartitionById(blocks, "block")
    unioned = (sent.select("block", "cast", F.explode("actors").alias("actor"))
               .groupBy("block", "actor").agg(F.hll_union_agg("cast").alias("reach")))
    counts = unioned.select("actor", (F.hll_sketch_estimate("reach") - 1).alias("n_costars"))
    # A block's unions fit in memory. Sorting instead would write a sketch for each credit.
    with setting(spark, "spark.sql.objectHashAggregate.sortBased.fallbackThreshold", 4 * ACTORS_PER_BLOCK):
        return materialise(counts, "costar-counts")


def film_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actors and films by their importance in the network of credits.

    A node counts for more if important nodes with few other links link to it. All scores
    add up to 1. An actor and a film of the same name are two nodes.
    """
    actors, films = two_sided_rank(actor_memberships(spark, data_dir), "actor", "movie")
    return (actors.select(F.lit("actor").alias("kind"), F.col("actor").alias("name"), "n_links", "score")
            .unionByName(films.select(F.lit("film").alias("kind"), F.col("movie").alias("name"), "n_links", "score")))
