"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` that processes the full output of the previous stage. All
stages except the last preserve the ``documents`` schema. ``sf_dir`` is the directory of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridmart.llm.exact_dedup import drop_exact_duplicates
from gridmart.llm.mixing import allocate_copies, cycled_weights, repeat_rows
from gridmart.llm.near_dedup import NearDuplicates
from gridmart.llm.packing import chunk_documents, pack_chunks
from gridmart.llm.quality_classifier import drop_low_quality_documents, fit_classifier
from gridmart.llm.queries import SOURCE_WEIGHTS, read_corpus_table, get_tokenizer_path
from gridmart.sources.scratch import Scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled input tables. Keep all if there are no labels."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_low_quality_documents(docs, fit_classifier(training_docs, labels))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty."""
    return drop_exact_duplicates(docs, Scratch(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates (at least 80% similarity on 5-word shingles)."""
    return NearDuplicates().drop(docs, Scratch(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts match the source weights. Copies keep their id."""
    return repeat_rows(
        allocate_copies(docs, cycled_weights(SOURCE_WEIGHTS), Scratch(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ids and position in a sequence of up to 2,048 tokens."""
    return pack_chunks(chunk_documents(docs, get_tokenizer_path()), Scratch(spark))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
