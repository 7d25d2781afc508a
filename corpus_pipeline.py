"""Turn raw documents into token ids for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the stage
before it kept. Between stages the documents are written to the shared work folder and
read again, so a lost executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, mixing, quality, secrets, simhash
from millrace.session import materialise
from millrace.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality.keep_good(docs, "text", "lang")


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_copies(docs, "doc_id", "text", words=4, max_bits=4)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blank out credentials; every document stays."""
    return secrets.redact(docs, "text").withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the weights of the sources ask: not at all, once or twice."""
    return mixing.take_mix(docs, "doc_id", "source", mixing.word_count("text"), [3, 1, 2], growth=1.5)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts and decode the ids again: packed token ids, their number and the
    digest of the text they give back.

    The ids are written in between, so that a task never runs an encoder and a decoder at once.
    """
    vocabulary = bpe.default_vocabulary()
    encoded = materialise(bpe.encode(docs, ["doc_id", "lang", "source"], "text", vocabulary), "encoded-texts")
    decoded = bpe.decode(encoded, encoded.columns, "ids", vocabulary)
    return decoded.select(*encoded.columns, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256"))


STAGES = [
    ("quality rules", quality_rules),
    ("near copies", near_copies),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
