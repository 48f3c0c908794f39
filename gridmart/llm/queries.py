"""Queries that run each operator with production settings on the full tables in a data directory.

Intermediate tables are written to the checkpoint directory and are not cleaned up, because the result reads from them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmart.llm.documents import assign_fold
from gridmart.llm.exact_dedup import group_exact_duplicates
from gridmart.llm.html_extraction import (
    extract_main_text,
    fit_content_model,
    label_by_landmarks,
    sample_pages,
)
from gridmart.llm.language_id import fit_language_model, identify_languages
from gridmart.llm.licenses import scan_licenses
from gridmart.llm.mixing import allocate_copies, cycled_weights
from gridmart.llm.near_dedup import NearDuplicates
from gridmart.llm.packing import chunk_documents, pack_chunks
from gridmart.llm.quality_classifier import fit_classifier, quality_score
from gridmart.llm.quality_rules import apply_rules
from gridmart.llm.repeats import Repeats
from gridmart.sources.scratch import Scratch

SOURCE_WEIGHTS = (5, 2, 1)
PAGES_TO_LABEL = 600


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, where ``name`` is ``documents``, ``labels`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path() -> str:
    """Return the path of the byte-level tokenizer in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions and the positions of MIT, Apache and GPL mentions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "matches"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules, with thresholds certified per language."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    evaluated_df = apply_rules(docs, labels, Scratch(spark))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "failed_rules",
        "stratum",
        "tolerance",
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with at least 80% similarity on 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return NearDuplicates(shingle_words=4).components(docs, Scratch(spark))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language. A quarter of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = assign_fold(4).eqNullSafe(2)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy and the size of its duplicate group, ignoring whitespace."""
    groups = group_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), Scratch(spark)
    )
    return groups.withColumnRenamed("digest", "text_sha256")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    allocations = allocate_copies(docs, cycled_weights(SOURCE_WEIGHTS), Scratch(spark))
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return allocations.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "row.source",
        "copies",
        "probability",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using a model trained on a sample of pages with content landmarks."""
    pages = read_corpus_table(spark, data_dir, "pages")
    with Scratch(spark) as scratch:
        labelled_df = scratch.keep(
            label_by_landmarks(sample_pages(pages.select("html"), PAGES_TO_LABEL))
        )
        weights = fit_content_model(labelled_df)
    extracted_df = extract_main_text(pages, weights)
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and a digest of the rest."""
    deduped_df = Repeats().remove(
        read_corpus_table(spark, data_dir, "documents"), Scratch(spark)
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tokenized document chunk a position in a training sequence of at most 2,048 tokens."""
    chunks = chunk_documents(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        with_ids=False,
    )
    return pack_chunks(chunks, Scratch(spark))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality. A third of the labels are held out from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = assign_fold(3).eqNullSafe(1)
    score = quality_score(
        fit_classifier(docs, labels.filter(~is_held_out)), F.col("text")
    )
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
