"""Run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.llm.decontamination import find_leaks
from pairsift.llm.divergence import audit_sources
from pairsift.llm.exact_duplicates import collapse_whitespace, mark_exact_duplicates
from pairsift.llm.language_model import score_documents
from pairsift.llm.mixing import MixConfig, allocate_copies
from pairsift.llm.near_duplicates import near_duplicate_classes
from pairsift.llm.neighbours import nearest_neighbours
from pairsift.llm.quality import score_quality
from pairsift.llm.substrings import remove_repeated_passages
from pairsift.llm.suffix_dedup import remove_repeated_bytes
from pairsift.llm.toxicity import DEFAULT_TRAINING_CONFIG, ToxicityModel
from pairsift.llm.words import WORD_PATTERN
from pairsift.session import repartition_to_all_cores

PRODUCTION_MIX = MixConfig(weights=(5, 2, 1), budget_share=1.0, max_epochs=3)
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, which is excluded from training. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 2, F.lit(True)
    ).alias("held_out")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from an earlier document, and hash the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    kept_words = F.array_join(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " ")
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs = repartition_to_all_cores(read_corpus_table(spark, data_dir, "documents"))
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the production mix."""
    return allocate_copies(
        repartition_to_all_cores(read_corpus_table(spark, data_dir, "documents")),
        PRODUCTION_MIX,
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes duplicated from earlier text, and hash the remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    span_count = F.size("removed_spans").cast("bigint").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        span_count,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on three quarters of the labels."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(4))
    scores, _ = score_quality(
        repartition_to_all_cores(read_corpus_table(spark, data_dir, "documents")),
        train_labels,
    )
    keep = (F.col("score") >= 0.5).alias("keep")
    return scores.select(
        "doc_id", is_held_out(4), "score", keep, "content_score", "metadata_score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the corpus."""
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~is_held_out(7)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on three quarters of the labels.

    `predicted` uses a single global threshold, while `rejected` uses the per-language threshold.
    """
    docs = repartition_to_all_cores(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    model = ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out(4))
    )
    predicted = (
        (F.col("score") >= DEFAULT_TRAINING_CONFIG.threshold)
        .cast("int")
        .alias("predicted")
    )
    return model.score(docs).select(
        "doc_id", is_held_out(4), "score", predicted, "threshold", "rejected"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group after whitespace normalization, and a hash of the normalized text."""
    normalized_text = collapse_whitespace(F.coalesce("text", F.lit(""))).alias("text")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", normalized_text
    )
    marked_df = mark_exact_duplicates(
        docs.withColumn("text_sha256", F.sha2("text", 256)), normalise=None
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in its language, and its 200 most overrepresented terms."""
    return audit_sources(
        repartition_to_all_cores(read_corpus_table(spark, data_dir, "documents"))
    )
