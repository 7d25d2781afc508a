"""How the sources of each language differ in the words they use.

A first pass finds the terms that stand in enough documents of their language. They are
dealt into shards, and a minimal perfect hash of each shard gives every term a slot. A
second pass over the documents gets these tables as a broadcast and counts by adding to
dense arrays, one per group of language and source. The tables of one broadcast never
exceed a fixed size: a larger vocabulary is counted in several passes.

Shares of terms are whole billionths, computed exactly, so that reruns and other
partitions give the same numbers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.perfecthash import PerfectHash, term_hashes
from millrace.llm.texts import utf8
from millrace.operators.rows import top_k_per_group
from millrace.session import materialise
from millrace.sources.tables import read_table

SHARD_TERMS = 8192
BROADCAST_BYTES = 64 << 20
# Distinct terms, and counting slots, that a task holds before it hands its counts on.
TERMS_HELD = 400_000
SLOTS_HELD = 20_000_000

# ASCII letters are folded to lower case; other ASCII characters separate terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and non-ASCII characters, only A to Z lower-cased."""
    return text.translate(FOLD).split()


def _repeated(value: str, times: int) -> pa.Array:
    return pa.repeat(pa.scalar(value, pa.string()), times)


def frequent_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang, term`` (bytes) of terms in at least ``min_docs`` documents of the language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = defaultdict(Counter)

        def drain() -> Iterator[pa.RecordBatch]:
            for lang, counts in seen.items():
                yield pa.RecordBatch.from_arrays(
                    [_repeated(lang, len(counts)), pa.array(counts.keys(), pa.binary()),
                     pa.array(counts.values(), pa.int64())], ["lang", "term", "n"])
            seen.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen[lang].update(set(terms_of(text.as_py())))
                if len(seen[lang]) > TERMS_HELD:
                    yield from drain()
        yield from drain()

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, term binary, n long")
    return counted.groupBy("lang", "term").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_docs) \
        .select("lang", "term")


def perfect_hashes(terms: DataFrame) -> DataFrame:
    """``lang, shards, shard, bits, sizes, terms``: one row per shard of a language's terms."""
    sizes = terms.groupBy("lang").agg(F.ceil(F.count("*") / SHARD_TERMS).alias("shards"))
    dealt = terms.join(sizes, "lang").withColumn(
        "shard", F.pmod(F.xxhash64(F.col("term").cast("string")), F.col("shards")))

    def build(shard: pa.Table) -> pa.Table:
        table = PerfectHash.build(sorted(shard["term"].to_pylist()))
        return pa.table({"lang": shard["lang"][:1], "shards": shard["shards"][:1], "shard": shard["shard"][:1],
                         "bits": [table.bits.tobytes()], "sizes": pa.array([table.sizes], pa.list_(pa.int64())),
                         "terms": pa.array([table.terms.to_pylist()], pa.list_(pa.binary()))})

    # Without the repartition, all shards of a language would stay in the task that the join gave it.
    return dealt.repartition("lang", "shard").groupBy("lang", "shard").applyInArrow(
        build, "lang string, shards long, shard long, bits binary, sizes array<long>, terms array<binary>")


class Slots:
    """The counting slots of one language: those of its shards, one after the other."""

    def __init__(self, rows: pa.Table) -> None:
        self.shards = rows["shards"][0].as_py()
        self.numbers = np.array(rows["shard"].to_pylist())
        self.tables = [PerfectHash(np.frombuffer(r["bits"].as_py(), np.uint64), r["sizes"].as_py(), r["terms"].values)
                       for r in (dict(zip(rows.column_names, row)) for row in zip(*rows.columns))]
        self.starts = np.cumsum([0, *[len(t.terms) for t in self.tables]])

    def find(self, terms: list[bytes]) -> np.ndarray:
        """The slot of each term, -1 for terms that are not counted."""
        hashes, names = term_hashes(terms), pa.array(terms, pa.binary())
        shards, slots = hashes.view(np.int64) % self.shards, np.full(len(terms), -1)
        for number, start, table in zip(self.numbers, self.starts, self.tables):
            at = np.flatnonzero(shards == number)
            found = table.slots(names.take(pa.array(at)), hashes[at])
            slots[at] = np.where(found >= 0, found + start, -1)
        return slots

    def place(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shard, and slot within the shard."""
        at = np.searchsorted(self.starts, slots, side="right") - 1
        return self.numbers[at], slots - self.starts[at]


def _recount(docs: DataFrame, hashes: Broadcast) -> DataFrame:
    """``lang, source, shard, slot, n`` for the terms of the broadcast tables, partly added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = hashes.value
        langs = rows["lang"].to_numpy()
        slots = {lang: Slots(rows.filter(pa.array(langs == lang))) for lang in set(langs)}
        words: dict[tuple, Counter] = defaultdict(Counter)
        counts: dict[tuple, np.ndarray] = {}

        def drain() -> Iterator[pa.RecordBatch]:
            for (lang, source), dense in counts.items():
                used = np.flatnonzero(dense)
                shard, slot = slots[lang].place(used)
                yield pa.RecordBatch.from_arrays(
                    [_repeated(lang, len(used)), _repeated(source, len(used)),
                     pa.array(shard, pa.int64()), pa.array(slot, pa.int64()), pa.array(dense[used])],
                    ["lang", "source", "shard", "slot", "n"])
            counts.clear()

        def settle() -> Iterator[pa.RecordBatch]:
            for group, found in words.items():
                at = slots[group[0]].find(list(found))
                if group not in counts:
                    counts[group] = np.zeros(slots[group[0]].starts[-1], np.int64)
                counts[group][at[at >= 0]] += np.fromiter(found.values(), np.int64, len(found))[at >= 0]
                if sum(map(len, counts.values())) > SLOTS_HELD:
                    yield from drain()
            words.clear()

        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if lang in slots:
                    words[lang, source].update(terms_of(text.as_py()))
            if sum(map(len, words.values())) > TERMS_HELD:
                yield from settle()
        yield from settle()
        yield from drain()

    return docs.select("lang", "source", "text").mapInArrow(
        run, "lang string, source string, shard long, slot long, n long")


def count_terms(docs: DataFrame, hashes: DataFrame, most_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``lang, source, shard, slot, n``: how often each group of documents has each hashed term.

    Shards are broadcast in as many rounds as keep each below ``most_bytes`` on average.
    """
    spark = docs.sparkSession
    size = F.octet_length("bits") + F.aggregate("terms", F.lit(0), lambda all, t: all + F.octet_length(t) + 4)
    rounds = -(-(hashes.agg(F.sum(size)).first()[0] or 0) // most_bytes)
    counted = []
    for number in range(rounds):
        rows = hashes.filter(F.pmod(F.xxhash64("lang", "shard"), F.lit(rounds)) == number).toArrow()
        if rows.num_rows:
            counted.append(_recount(docs, spark.sparkContext.broadcast(rows)))
    if not counted:
        return spark.createDataFrame([], "lang string, source string, shard long, slot long, n long")
    return reduce(DataFrame.unionByName, counted).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))


def _share(n: str, total: str) -> Column:
    """A term's smoothed share in whole billionths, plus one, for ``v`` terms in all."""
    return F.expr(f"1 + (1000000000BD * ({n} + 5)) div ({total} + 5 * v)")


def _differences(shares: pa.Table) -> pa.Table:
    """Sums of absolute differences between all sources, over the terms of one shard.

    The row with slot -1 has a source's share of any term that it lacks.
    """
    names, slots, share = shares["source"].to_pylist(), shares["slot"].to_numpy(), shares["p"].to_numpy()
    sources = sorted(set(names))
    number = {name: at for at, name in enumerate(sources)}
    row = np.array([number[name] for name in names])
    table = np.zeros((len(sources), shares["terms"][0].as_py()), np.int64)
    absent = slots < 0
    table[row[absent]] = share[absent, None]
    table[row[~absent], slots[~absent]] = share[~absent]
    apart = np.stack([np.abs(table - one).sum(1) for one in table]).ravel()
    return pa.table({"lang": pa.repeat(shares["lang"][0], len(apart)),
                     "source": np.repeat(sources, len(sources)).tolist(), "item": sources * len(sources),
                     "value": apart})


def source_divergence(docs: DataFrame, text: str, lang: str, source: str, min_docs: int = 30,
                      top_terms: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each group of language and source.

    In part ``pair``, ``item`` is each other source of the language and ``value`` how far
    the shares of all kept terms differ in sum. In part ``term``, items are the
    ``top_terms`` terms whose share exceeds that in the whole language most. Missing
    texts, languages and sources count as empty. A language without a kept term has
    pairs of value 0 and no terms.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
                       utf8(text).alias("text"))
    hashes = materialise(perfect_hashes(frequent_terms(rows, min_docs)), "divergence-hashes")
    counts = materialise(count_terms(rows, hashes), "divergence-counts")
    sizes = hashes.groupBy("lang").agg(F.sum(F.size("terms")).alias("v"))
    groups = materialise(
        rows.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(sizes, "lang", "left")
        .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"),
                F.coalesce("v", F.lit(0)).alias("v")), "divergence-groups")

    shares = counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "shard", "slot", _share("n", "total").alias("p"))
    absent = groups.join(hashes.select("lang", "shard"), "lang").select(
        "lang", "source", "shard", F.lit(-1).cast("long").alias("slot"), _share("0", "total").alias("p"))
    apart = (shares.unionByName(absent).join(hashes.select("lang", "shard", F.size("terms").alias("terms")),
                                             ["lang", "shard"])
             .groupBy("lang", "shard").applyInArrow(_differences, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (groups.select("lang", "source").join(others, "lang").filter("source <> item")
             .join(apart, ["lang", "source", "item"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0))))
    order = [F.desc("value"), F.col("item").cast("binary")]
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    whole = groups.groupBy("lang").agg(F.sum("total").alias("all"), F.first("v").alias("v"))
    names = hashes.select("lang", "shard", F.posexplode("terms").alias("slot", "item"))
    usual = (counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n")).join(whole, "lang")
             .join(names, ["lang", "shard", "slot"])
             .select("lang", "shard", "slot", F.col("item").cast("string").alias("item"),
                     _share("n", "all").alias("q")))
    above = (shares.join(usual, ["lang", "shard", "slot"]).filter("p > q")
             .select("lang", "source", "item", (F.col("p") - F.col("q")).alias("value")))
    telling = top_k_per_group(above, ["lang", "source"], top_terms, order)
    return (ranked.withColumn("part", F.lit("pair")).unionByName(telling.withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary audit of all documents: how the sources of each language differ."""
    docs = read_table(spark, data_dir, "documents", ["text", "lang", "source"])
    return source_divergence(docs, "text", "lang", "source")
