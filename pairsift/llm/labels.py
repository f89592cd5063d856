"""Clean manual classifier labels and split them into training and calibration sets by a seeded hash of the id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About one in this many labels is held out from training for score calibration.
CALIBRATION_MODULUS = 8


def get_consistent_labels(labels: DataFrame, label_col: str, seed: int) -> DataFrame:
    """Return (doc_id, label, draw, calibrates) for each id whose labels agree, ignoring values other than 0 and 1.

    `draw` is a seeded hash of the id, so taking the rows with the smallest values gives a random sample of any size.
    """
    int_labels = labels.select(
        "doc_id", F.col(label_col).try_cast("int").alias("label")
    )
    mean_labels = (
        int_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("mean"))
    )
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"), F.lit(seed))
    return mean_labels.filter("mean IN (0, 1)").select(
        "doc_id",
        F.col("mean").cast("int").alias("label"),
        id_hash.alias("draw"),
        (id_hash % CALIBRATION_MODULUS == 0).alias("calibrates"),
    )
