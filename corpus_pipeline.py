"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it kept and returns
documents; the last adds their token ids.  ``run`` writes every stage's
result to the shared checkpoint folder and reads it again, so a stage that
fails is restarted from stored rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from scriptorium.llm.bpe import encode_texts, read_definition
from scriptorium.llm.mixing import mixed_documents
from scriptorium.llm.quality import keep_good
from scriptorium.llm.repeats import without_repeats
from scriptorium.llm.similarity import one_of_each_group
from scriptorium.session import scratch_dir
from scriptorium.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return keep_good(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return one_of_each_group(docs)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return without_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the sources' texts in the target proportions."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text."""
    return encode_texts(docs, read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", filter_quality),
    ("similar documents", drop_similar),
    ("repeated passages", cut_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = load_table(spark, sf_dir, "documents")
    folder = scratch_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
