"""Byte-pair encoding and decoding of texts with a given vocabulary.

A text is cut at single spaces into words that can be encoded on their own. The words
that are frequent in the corpus are encoded once and compiled into a shared lexicon
(:mod:`millrace.llm.lexicon`); all others are merged pair by pair. Both give the same
ids, so the lexicon's size changes speed and never the result.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.lexicon import Lexicon, compile_lexicon
from millrace.llm.texts import annotate
from millrace.session import materialise
from millrace.sources.tables import read_table

# How byte-level vocabularies cut a text before merging.
PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
OTHER_SPACE = [chr(c) for c in range(0x3001) if c != 0x20 and regex.match(r"\s", chr(c))]
# A longer piece is merged by whole passes.
LONG_PIECE = 500
# Texts, and bytes of texts, whose words are encoded together; bounds the memory of a task.
TEXTS_AT_ONCE = 1000
BYTES_AT_ONCE = 4 << 20
# Longer words are not worth a place in the lexicon, which passes through Spark's driver.
LEXICON_WORD_BYTES = 100


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves and the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Vocabulary:
    """Merges and token bytes of a byte-level BPE vocabulary file (``tokenizer.json``)."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        characters = byte_characters()
        to_byte = {c: b for b, c in characters.items()}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            if token not in self.special:
                self.tokens[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.byte_ids = [ids[characters[b]] for b in range(256)]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.ranks = {(ids[left], ids[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.merged = [ids[left + right] for left, right in pairs]
        # The same as sorted arrays, to look up many pairs at once.
        keys = np.array([a * len(self.tokens) + b for a, b in self.ranks], np.int64)
        self._pair_ranks = np.argsort(keys)
        self._pairs = keys[self._pair_ranks]
        self._merged = np.array(self.merged, np.uint32)
        self._byte_ids = np.array(self.byte_ids, np.uint32)
        self.splits = re.compile("|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the first pair of the lowest rank is merged, until none is left."""
        ids = [self.byte_ids[b] for b in piece]
        if len(ids) > LONG_PIECE:
            return self._merge_passes(ids)
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            at = ranks.index(best)
            ids[at:at + 2] = [self.merged[best]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((ids[at - 1], ids[at]), none)
            if at < len(ranks):
                ranks[at] = rank_of((ids[at], ids[at + 1]), none)
        return ids

    def merge_all(self, pieces: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Many pieces with their packed ids. Pieces of one length are merged side by side:
        each step merges one pair in every piece that has a pair left."""
        by_length: dict[int, list[bytes]] = {}
        for piece in pieces:
            by_length.setdefault(len(piece), []).append(piece)
        for length, group in by_length.items():
            if length > LONG_PIECE // 10:
                yield from ((p, array("I", self.merge(p)).tobytes()) for p in group)
                continue
            left = np.arange(len(group))
            ids = self._byte_ids[np.frombuffer(b"".join(group), np.uint8)].reshape(-1, length)
            ranks = self._ranks(ids[:, :-1], ids[:, 1:])
            while len(left):
                best = ranks.min(axis=1, initial=len(self.merged))
                done = best == len(self.merged)
                for i, row in zip(left[done].tolist(), ids[done]):
                    yield group[i], row.tobytes()
                left, ids, ranks, best = left[~done], ids[~done], ranks[~done], best[~done]
                if not len(left):
                    break
                rows, at = np.arange(len(left)), ranks.argmin(axis=1)
                after = np.arange(ids.shape[1] - 1) > at[:, None]
                ids = np.where(after, ids[:, 1:], ids[:, :-1])
                ids[rows, at] = self._merged[best]
                ranks = np.where(after[:, :-1], ranks[:, 1:], ranks[:, :-1])
                for side in (at - 1, at):
                    real = (side >= 0) & (side < ranks.shape[1])
                    r, c = rows[real], side[real]
                    ranks[r, c] = self._ranks(ids[r, c], ids[r, c + 1])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; the number of merges where there is none."""
        keys = left.astype(np.int64) * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
        return np.where(self._pairs[at] == keys, self._pair_ranks[at], len(self.merged))

    def _merge_passes(self, ids: list[int]) -> list[int]:
        """The same with all places of a pair merged in one pass: a merge only makes pairs
        that rank later, so none of them could have come first."""
        none = len(self.merged)
        while len(ids) > 1:
            ranks = [self.ranks.get(pair, none) for pair in zip(ids, ids[1:])]
            if (best := min(ranks)) == none:
                break
            merged, at = [], 0
            while at < len(ids):
                hit = at < len(ranks) and ranks[at] == best
                merged.append(self.merged[best] if hit else ids[at])
                at += 1 + hit
            ids = merged
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for piece in PIECE.findall(text) for i in self.merge(piece.encode())]


class Encoder(dict):
    """Packed ids of words, each looked up in the lexicon or merged when first met.

    Ids are remembered and forgotten once there are more than ``most`` words.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon, most: int = 100_000) -> None:
        super().__init__()
        self.vocabulary, self.lexicon, self.most = vocabulary, lexicon, most

    def __missing__(self, word: str) -> bytes:
        self.learn([word])
        return self[word]

    def learn(self, words: Iterable[str]) -> None:
        """Encode the words that are not remembered, all at once."""
        if len(self) >= self.most:
            self.clear()
        new, unseen = [word for word in words if word not in self], {}
        for word, ids in zip(new, self.lexicon.get_all([word.encode() for word in new])):
            if ids is None:
                unseen[word] = [piece.encode() for piece in PIECE.findall(word)]
            else:
                self[word] = ids
        packed = dict(self.vocabulary.merge_all(list({p for pieces in unseen.values() for p in pieces})))
        for word, pieces in unseen.items():
            self[word] = b"".join([packed[p] for p in pieces])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian 32-bit numbers. Special tokens in the text count as such."""
        packed, at = [], 0
        for match in self.vocabulary.splits.finditer(text):
            packed += [self._plain(text[at:match.start()]),
                       array("I", [self.vocabulary.special[match[0]]]).tobytes()]
            at = match.end()
        return b"".join([*packed, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, words_of(text)))


def words_of(text: str) -> list[str]:
    """The text cut before each space between two words; each is encoded on its own.

    A space next to other white space, or at either end, does not separate two words;
    a text with such a space is cut into pieces as the vocabulary does it.
    """
    if not text:
        return []
    first, *others = text.split(" ")
    if not first or "" in others or any(
            f" {c}" in text or f"{c} " in text for c in OTHER_SPACE if c in text):
        return PIECE.findall(text)
    return [first, *[" " + word for word in others]]


def frequent_words(docs: DataFrame, text: str, most: int) -> list[str]:
    """The ``most`` most frequent words that the texts have twice or more, each with the
    space before it.

    Words are first tallied by the number of binary digits in their count. That gives a
    count which all words in question reach, and only those go on to the driver.
    """
    words = (docs.select(F.explode(F.split(text, " ")).alias("word"))
             .filter(F.octet_length("word") <= LEXICON_WORD_BYTES).groupBy("word").count())
    counts = materialise(words.filter("count > 1"), "word-counts")
    tally = counts.groupBy(F.length(F.bin("count")).alias("digits")).agg(F.count("*").alias("n"))
    reached = least = 0
    for row in tally.orderBy(F.desc("digits")).collect():
        if reached < most:
            reached, least = reached + row.n, 2 ** (row.digits - 1)
    top = counts.filter(F.col("count") >= least).orderBy(F.desc("count"), "word").limit(most)
    return [" " + r.word for r in top.collect()]


def _portions(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of few texts and few bytes; one long text is a slice of its own."""
    start = held = 0
    for at, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if at > start and (at - start >= TEXTS_AT_ONCE or held + size > BYTES_AT_ONCE):
            yield batch.slice(start, at - start)
            start, held = at, 0
        held += size
    yield batch.slice(start)


def encode(docs: DataFrame, keep: list[str], text: str, vocabulary_file: str,
           lexicon_words: int = 50_000) -> DataFrame:
    """The columns in ``keep`` and ``ids``: the text's token ids, packed as little-endian
    unsigned 32-bit numbers.

    A null text is empty and has no ids. A kept column named ``ids`` is replaced. The lexicon holds the ``lexicon_words`` most
    frequent words, a bounded table that is built once and sent to every machine.
    """
    spark, keep = docs.sparkSession, [column for column in keep if column != "ids"]
    with open(vocabulary_file, encoding="utf-8") as file:
        content = file.read()
    vocabulary = Vocabulary(content)
    entries = {w.encode(): vocabulary.encode(w) for w in frequent_words(docs, text, lexicon_words)}
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    np.save(path, compile_lexicon(entries))
    spark.sparkContext.addFile(path)
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(shared.value), Lexicon.open(SparkFiles.get(name)))
        for batch in (portion for b in batches for portion in _portions(b, len(keep))):
            texts = batch.column(len(keep))
            encoder.learn({word for value in texts for word in words_of(value.as_py())})
            ids = pa.array([encoder.encode(value.as_py()) for value in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], ids], [*keep, "ids"])

    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("utf8"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return rows.mapInArrow(run, kept + "ids binary")


def decode(encoded: DataFrame, keep: list[str], ids: str, vocabulary_file: str) -> DataFrame:
    """The columns in ``keep`` and ``text``, decoded from packed ids, special tokens included."""
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def make():
        token = Vocabulary(shared.value).tokens.__getitem__
        return lambda packed: (b"".join(map(token, array("I", packed))).decode("utf-8", "replace"),)

    return annotate(encoded, keep, F.col(ids), {"text": "string"}, make)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str,
                    vocabulary_file: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both."""
    path = vocabulary_file or default_vocabulary()
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = encode(docs, ["doc_id"], "text", path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), "ids")
    decoded = decode(encoded, ["doc_id", "n_tokens", "ids_sha256"], "ids", path)
    return decoded.select("doc_id", "n_tokens", "ids_sha256",
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
