"""Remove passages that an earlier document already has.

A window of 13 words is compared through its anchor: of the short word groups in it, the
one with the lowest hash. Equal windows have equal anchors, and neighbouring windows
mostly share theirs, so documents need to exchange only one anchor in about five words.
Where an anchor recurs in several documents, the passages around it are confirmed word by
word: each task compiles an Aho-Corasick automaton of the passages of its anchors and
finds every place where they occur.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.texts import annotate, utf8
from millrace.session import materialise, materialise_by
from millrace.sources.tables import read_table

ANCHOR_WORDS = 5
# An anchor in more documents than this is split over several tasks.
DOCS_PER_TASK = 2000
# Words of passages that one automaton is compiled from, and most words held at once where
# a single anchor has more.
BLOCK_WORDS = 5_000
LONG_BLOCK_WORDS = 200_000
MIX, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def window_anchors(words: list[bytes], window: int) -> np.ndarray:
    """The anchor of the window that starts at each word; empty for a shorter text."""
    if len(words) < window:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(codes) - ANCHOR_WORDS + 1
    groups = codes[:n].copy()
    for i in range(1, ANCHOR_WORDS):
        groups = groups * MIX + codes[i:n + i]
    groups = (groups ^ (groups >> np.uint64(29))) * SPREAD
    groups ^= groups >> np.uint64(32)
    n = len(words) - window + 1
    lowest = groups[:n].copy()
    for i in range(1, window - ANCHOR_WORDS + 1):
        np.minimum(lowest, groups[i:n + i], out=lowest)
    return lowest.view(np.int64)


def _document_anchors(docs: DataFrame, window: int) -> DataFrame:
    """``anchor, doc``: each anchor of each document once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(t.as_py().split(), window)) for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, np.int64), *found])),
                 pa.array(ids.astype(np.int64))], ["anchor", "doc"])

    return docs.select("doc", "text").mapInArrow(run, "anchor long, doc long")


PASSAGE = pa.schema([("anchor", pa.int64()), ("part", pa.int32()), ("doc", pa.int64()),
                     ("row", pa.int64()), ("start", pa.int32()), ("words", pa.binary())])


def _passages(hits: DataFrame, window: int) -> DataFrame:
    """The stretches of words whose windows share an anchor that recurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, row, text, anchors, parts in zip(*(c.to_pylist() for c in batch.columns)):
                words, part_of = text.split(), dict(zip(anchors, parts))
                found = window_anchors(words, window)
                cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
                for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)]):
                    anchor = int(found[a]) if b > a else None
                    if anchor in part_of:
                        rows.append((anchor, part_of[anchor], doc, row, a,
                                     b" ".join(words[a:b + window - 1])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), PASSAGE)] if rows
                else [pa.array([], f.type) for f in PASSAGE], schema=PASSAGE)

    return hits.select("doc", "row", "text", "anchors", "parts").mapInArrow(
        run, "anchor long, part int, doc long, row long, start int, words binary")


class _Locator:
    """Finds which windows of passages earlier documents have."""

    def __init__(self, window: int) -> None:
        self.window, self.letters, self.automaton = window, {}, ahocorasick.Automaton()

    def spell(self, words: bytes) -> str:
        """Two characters for each word, the same for equal words only.

        A node of the automaton searches its children one by one, so few may follow
        each character. The first of the two is never below 256 and the second always is,
        so that matches start at words.
        """
        letters, words = self.letters, words.split(b" ")
        for word in words:
            if word not in letters:
                letters[word] = chr(256 + (len(letters) >> 8)) + chr(len(letters) & 255)
        return "".join([letters[word] for word in words])

    def first_documents(self, passages: list[tuple]) -> Iterator[tuple]:
        """Each passage with, per window, the first document that has the window."""
        n, spelled = 2 * self.window, {}
        for _, _, doc, *_, words in passages:
            if words not in spelled:
                text = spelled[words] = self.spell(words)
                for i in range(0, len(text) - n + 1, 2):
                    # A task can hold several parts of an anchor, one after the other.
                    if self.automaton.get(text[i:i + n], doc + 1) > doc:
                        self.automaton.add_word(text[i:i + n], doc)
        self.automaton.make_automaton()
        places = {words: [first for _, first in self.automaton.iter(text)]
                  for words, text in spelled.items()}
        for passage in passages:
            yield passage, places[passage[-1]]


FOUND = pa.schema([("doc", pa.int64()), ("row", pa.int64()), ("start", pa.int32()),
                   ("end", pa.int32()), ("open_window", pa.binary())])


def _locate(passages: DataFrame, window: int) -> DataFrame:
    """``doc, row, start, end``: words in windows that an earlier document has.

    Where an anchor is split over tasks, windows that are new to their task come back
    with their words in ``open_window``, to be compared between the tasks.
    """
    def report(locator: _Locator, block: list[tuple]) -> pa.RecordBatch:
        rows = []
        for (_, part, doc, row, start, words), firsts in locator.first_documents(block):
            at = None  # start of the run of windows that are not new
            for i, first in enumerate([*firsts, doc]):
                if first < doc and at is None:
                    at = i
                elif first >= doc:
                    if at is not None:
                        rows.append((doc, row, start + at, start + i + window - 1, None))
                        at = None
                    if part >= 0 and i < len(firsts):
                        rows.append((doc, row, start + i, start + i + window,
                                     b" ".join(words.split(b" ")[i:i + window])))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND)] if rows
            else [pa.array([], f.type) for f in FOUND], schema=FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locator, block, size = _Locator(window), [], 0
        for batch in batches:
            for passage in zip(*(c.to_pylist() for c in batch.columns)):
                # An automaton serves whole anchors; only one with very many words goes on
                # with the automaton of its earlier passages.
                new_anchor = bool(block) and passage[:2] != block[-1][:2]
                if size > (BLOCK_WORDS if new_anchor else LONG_BLOCK_WORDS):
                    yield report(locator, block)
                    if new_anchor:
                        locator = _Locator(window)
                    block, size = [], 0
                block.append(passage)
                size += passage[5].count(b" ") + 1
        if block:
            yield report(locator, block)

    return (passages.repartition("anchor", "part")
            .sortWithinPartitions("anchor", "part", "doc", "start")
            .mapInArrow(run, "doc long, row long, start int, end int, open_window binary"))


STRIPPED = pa.schema([("doc", pa.int64()), ("row", pa.int64()), ("n_removed", pa.int64()),
                      ("kept", pa.binary())])


def _strip(hits: DataFrame) -> DataFrame:
    """``doc, row, n_removed, kept`` of documents with words to remove.

    The places of all rows that share an id come together, each with its ``row``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stripped = []
            for doc, row, text, rows, starts, ends in zip(*(c.to_pylist() for c in batch.columns)):
                own = np.array(rows) == row
                if not own.any():
                    continue
                words = text.split()
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, np.array(starts)[own], 1)
                np.subtract.at(depth, np.array(ends)[own], 1)
                free = np.cumsum(depth[:-1]) == 0
                stripped.append((doc, row, len(words) - int(free.sum()),
                                 b" ".join([w for w, keep in zip(words, free.tolist()) if keep])))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(STRIPPED.names, values)) for values in stripped], schema=STRIPPED)

    return hits.mapInArrow(run, "doc long, row long, n_removed long, kept binary")


def remove_repeats(docs: DataFrame, doc_id: str, text: str, window: int = 13) -> DataFrame:
    """``doc_id, row, n_removed, kept`` for each document that loses words; ``kept`` has the
    rest, joined by single spaces, as UTF-8.

    A word goes if it lies in a window of ``window`` words that also starts in a document
    with a smaller id, as the texts came in. Ids are whole numbers. Rows that share an id
    do not count as earlier than each other and are told apart by ``row``, the
    ``xxhash64`` of the text. Rows without an id are left alone.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc"), utf8(text).alias("text")) \
        .filter("doc IS NOT NULL")
    same = Window.partitionBy("anchor")
    recurring = (_document_anchors(texts, window)
                 .withColumn("first", F.min("doc").over(same)).withColumn("last", F.max("doc").over(same))
                 .withColumn("n", F.count("*").over(same)).filter("first < last"))
    # Part -1 means that the anchor is not split.
    part = F.when(F.col("n") <= DOCS_PER_TASK, -1).otherwise(
        F.pmod(F.xxhash64("doc"), F.ceil(F.col("n") / DOCS_PER_TASK))).cast("int")
    anchors = (recurring.groupBy("doc").agg(F.collect_list(F.struct("anchor", part.alias("part"))).alias("a"))
               .select("doc", F.col("a.anchor").alias("anchors"), F.col("a.part").alias("parts")))
    hits = materialise_by(texts.withColumn("row", F.xxhash64("text")).join(anchors, "doc"), "doc", "phrase_hits")
    found = materialise(_locate(_passages(hits, window), window), "phrase-places")
    earliest = F.min("doc").over(Window.partitionBy("open_window"))
    split = (found.filter("open_window IS NOT NULL").withColumn("first", earliest)
             .filter("first < doc").select("doc", "row", "start", "end"))
    places = (found.filter("open_window IS NULL").select("doc", "row", "start", "end").unionByName(split)
              .groupBy("doc").agg(F.collect_list(F.struct("row", "start", "end")).alias("p"))
              .select("doc", F.col("p.row").alias("rows"), F.col("p.start").alias("starts"),
                      F.col("p.end").alias("ends")))
    stripped = _strip(hits.select("doc", "row", "text").join(places, "doc")
                      .select("doc", "row", "text", "rows", "starts", "ends"))
    return stripped.withColumnRenamed("doc", doc_id)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, how many go as repeats, and a digest of what is kept."""
    def whole(value: bytes) -> tuple:
        words = value.split()
        return len(words), hashlib.sha256(b" ".join(words)).hexdigest()

    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    stripped = remove_repeats(docs, "doc_id", "text").select(
        F.col("doc_id").alias("doc"), "row", "n_removed", F.sha2("kept", 256).alias("rest"))
    # Rows that repeat one another entirely were stripped alike.
    changed = materialise(stripped.dropDuplicates(["doc", "row"]), "phrase-digests")
    all_docs = annotate(docs.withColumn("row", F.xxhash64(utf8("text"))), ["doc_id", "row"],
                        utf8("text"), {"n_words": "long", "full": "string"}, lambda: whole)
    return (all_docs.alias("a").join(changed.alias("c"), (F.col("doc_id") == F.col("doc"))
                                     & (F.col("a.row") == F.col("c.row")), "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("rest", "full").alias("kept_sha256")))
