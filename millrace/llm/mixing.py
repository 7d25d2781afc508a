"""Mix sources to target weights by taking each document a whole number of times.

A source's target divided by its size is how often each of its documents should be
taken, for example 1.4 times: once, and once more with probability 0.4. Those
fractions are rounded by pivoting: two documents trade probability until one of them
is at 0 or 1, such that the expected size of both together stays the same. Every
document keeps its probability, and the total of a source stays at its target up
to half of one document, the last one, which goes to the nearer side.

The trades form a reduction tree. A group of some dozens of documents of one source
leaves one undecided document, which enters a group of the next level, until each
source has one left. No group grows with its source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.texts import WORD
from millrace.operators.rows import numbered
from millrace.session import materialise
from millrace.sources.tables import read_table

GROUP_SIZE = 48
MAX_COPIES = 2


def source_targets(sizes: DataFrame, weights: list[float], growth: float) -> DataFrame:
    """``source, n, source_size, target`` from the columns ``source`` and ``size``.

    All targets add up to ``growth`` times all sizes. They are shared by weight, the
    weights repeating over the sources in code point order with null last, but none
    exceeds ``MAX_COPIES`` times its source's size: what is above goes to the others
    by weight, until none is above.
    """
    sources = materialise(
        numbered(sizes.groupBy("source").agg(F.count("*").alias("n"), F.sum("size").alias("source_size")),
                 [F.asc_nulls_last("source")], "position")
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                           (F.col("position") % len(weights) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * MAX_COPIES), "mix-sources")
    total = sources.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    wanted = growth * (total["size"] or 0)
    level, full = wanted / total["weight"] if total["weight"] else 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * level
        state = sources.agg(F.count_if(above).alias("full"), F.sum(F.when(above, F.col("most"))).alias("used"),
                            F.sum(F.when(~above, F.col("weight"))).alias("open")).first()
        if state["full"] == full or not state["open"]:
            break
        full, level = state["full"], (wanted - (state["used"] or 0)) / state["open"]
    return sources.select("source", "n", "source_size",
                          F.least("most", F.col("weight") * level).cast("double").alias("target"))


def _uniform(*keys: Column | str) -> Column:
    """A reproducible draw between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _trade(held: Column, new: Column) -> Column:
    """``decided, open`` after two documents trade probability until one is at 0 or 1."""
    def settle(up: Column) -> Column:
        """``up``: the held document gains, else it loses."""
        gap = F.when(up, 1 - held["p"]).otherwise(held["p"]) * held["size"]
        room = F.when(up, new["p"]).otherwise(1 - new["p"]) * new["size"]
        sign = F.when(up, 1.0).otherwise(-1.0)
        return F.when(gap <= room, F.struct(
            _with(held, F.when(up, 1.0).otherwise(0.0)).alias("decided"),
            _with(new, new["p"] - sign * gap / new["size"]).alias("open"))).otherwise(F.struct(
                _with(new, F.when(up, 0.0).otherwise(1.0)).alias("decided"),
                _with(held, held["p"] + sign * room / held["size"]).alias("open")))

    gain = F.least((1 - held["p"]) * held["size"], new["p"] * new["size"])
    loss = F.least(held["p"] * held["size"], (1 - new["p"]) * new["size"])
    draw = _uniform(F.lit("trade"), held["id"], new["id"])
    return _let(draw * (gain + loss) < loss, settle)


def _with(doc: Column, p: Column) -> Column:
    return F.struct(doc["id"].alias("id"), doc["size"].alias("size"),
                    F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)).alias("p"))


def _reduce_group(docs: Column) -> Column:
    """All of a group's documents; the first is the one still open."""
    return F.aggregate(
        F.slice(docs, F.lit(2), F.size(docs)), F.slice(docs, 1, 1),
        lambda done, new: _let(_trade(done[0], new), lambda step: F.concat(
            F.array(step["open"]), F.slice(done, F.lit(2), F.size(done)), F.array(step["decided"]))))


def copies(docs: DataFrame, doc_id: str, source: str, size: Column, weights: list[float],
           growth: float) -> DataFrame:
    """``doc_id, size, source_size, target, copies``: how often the mix takes each row.

    ``size`` is a whole number per row, null counting as 0. Rows of size 0 add nothing
    and are drawn on their own. The same rows always give the same mix.
    """
    rows = materialise(docs.select(
        F.col(doc_id).alias("id"), F.col(source).cast("string").alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size")), "mix-sizes")
    targets = materialise(source_targets(rows, weights, growth), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = targets.select(
        F.col("source").alias("of"), "n", "source_size", "target",
        F.floor(rate).cast("int").alias("whole"), (rate - F.floor(rate)).alias("p"))
    joined = rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
    open_docs = joined.filter("p > 0 AND size > 0").select("source", "id", "size", "p", "n")
    decided = [joined.filter("p = 0 OR size = 0").select(
        "source", "id", "size", (_uniform(F.lit("alone"), "id") < F.col("p")).cast("double").alias("p"))]
    largest, level = targets.agg(F.max("n")).first()[0] or 0, 0
    while largest > 1:
        groups = F.ceil(F.col("n") / GROUP_SIZE)
        grouped = (open_docs.withColumn("groups", groups)
                   .groupBy("source", "groups", F.pmod(F.xxhash64(F.lit(level), "id"), "groups").alias("g"))
                   .agg(F.sort_array(F.collect_list(F.struct(
                       F.xxhash64("id").alias("order"), "id", "size", "p"))).alias("docs"))
                   .select("source", "groups", _reduce_group(F.transform(
                       "docs", lambda d: F.struct(d["id"].alias("id"), d["size"].alias("size"),
                                                  d["p"].alias("p")))).alias("docs")))
        done = materialise(grouped.select("source", F.col("groups").alias("n"), F.posexplode("docs"))
                           .select("source", "n", "pos", "col.*"), "mix-level")
        decided.append(done.filter("pos > 0").select("source", "id", "size", "p"))
        open_docs = done.filter("pos = 0").drop("pos")
        largest, level = -(-largest // GROUP_SIZE), level + 1
    decided.append(open_docs.select("source", "id", "size", F.round("p").alias("p")))
    return (reduce(DataFrame.unionByName, decided)
            .join(rates.drop("p"), F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(doc_id), "size", "source_size", "target",
                    (F.col("whole") + F.col("p")).cast("int").alias("copies")))


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0))


def take_mix(docs: DataFrame, doc_id: str, source: str, size: Column, weights: list[float],
             growth: float) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Rows that share an id are taken equally often, as often as the luckiest of them.
    """
    taken = materialise(
        copies(docs, doc_id, source, size, weights, growth).select(F.col(doc_id).alias("key"), "copies")
        .groupBy("key").agg(F.max("copies").alias("copies")).filter("copies > 0"), "mix-taken")
    # Under one name, the columns of docs cannot clash with others. The join is the same at
    # every size: the texts are shuffled once, against a side of ids.
    packed = docs.select(F.col(doc_id).alias("id"), F.struct("*").alias("row"))
    return (packed.join(taken.hint("shuffle_hash"), F.col("id").eqNullSafe(F.col("key")))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents at 1.5 times their size, with source weights 3, 1, 2 in turn."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "text"])
    mixed = copies(docs, "doc_id", "source", word_count("text"), [3, 1, 2], growth=1.5)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))
