"""Build a training mix from raw documents: toxicity filtering, deduplication, decontamination and source mixing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `documents`,
`labels` and `benchmark` tables, and processes the full output of the previous stage. All stages but
the last preserve the input schema, including extra columns. Each operator's docstring describes how
it handles nulls, empty texts and duplicate rows; empty input produces empty output.

    python corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.llm.decontamination import drop_contaminated
from pairsift.llm.mixing import mix_sources
from pairsift.llm.near_duplicates import drop_near_duplicates
from pairsift.llm.queries import PRODUCTION_MIX, read_corpus_table
from pairsift.llm.suffix_dedup import remove_repeated_bytes
from pairsift.llm.toxicity import ToxicityModel
from pairsift.session import build_session, repartition_to_all_cores
from pairsift.sources.scratch import new_scratch_path, scratch_scope, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents at or above their language's threshold.

    Null text is scored as empty text, and duplicate rows get the same result. Without labels, nothing is dropped.
    """
    docs = repartition_to_all_cores(docs)
    return ToxicityModel.fit(
        docs, read_corpus_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Identical rows count as duplicates, as do all texts with no words, including nulls.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every 100-byte substring that occurs earlier, and recompute `n_chars` for the modified texts.

    Documents whose text is removed entirely are dropped. Unmodified documents are kept as is, even with null text.
    """
    other_columns = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("others")
    deduped_df = remove_repeated_bytes(
        docs.select("doc_id", "text", F.isnull("text").alias("was_null"), other_columns)
    )
    updated_columns = {
        "text": F.when(~F.col("was_null"), F.col("text")),
        "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("others.n_chars")
        ),
    }
    filtered_df = deduped_df.filter("n_removed = 0 OR text <> ''")
    return filtered_df.select(
        *(
            updated_columns.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return drop_contaminated(
        repartition_to_all_cores(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to the target source weights; `epoch` numbers each document's copies.

    An existing `epoch` column is overwritten. A null source is treated as a separate source, and null text has no words.
    """
    return mix_sources(repartition_to_all_cores(docs), PRODUCTION_MIX)


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", drop_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is written to the shared checkpoint directory and read back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), checkpoint_path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
