"""Hash-clustered Parquet tables that use data skipping for fast point lookups.

Rows are sorted by cell, a bucket given by the leading bits of the lookup columns' hash. The number of
bits is chosen so that a cell holds about `ROWS_PER_CELL` rows. Adjacent cells form a zone, stored as
one partition directory. A lookup is a plain filter on both columns: Spark prunes the other partitions,
and Parquet dictionary filtering skips row groups that contain none of the requested cells. Each value
therefore costs about one footer and one row group read, regardless of table size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.functions.columns import is_in_integers
from pairsift.session import MAX_AUTO_TASKS, get_shuffle_partitions

ROWS_PER_CELL = 256
ROWS_PER_GROUP = 2048
ZONE_BITS = 12
MOST_LOOKUPS = 20_000


def write_clustered(
    df: DataFrame, folder: str, by: Sequence[str], expected_rows: int
) -> tuple[int, int]:
    """Write a new clustered table and return its row count and the bit shift that maps a hash to its cell.

    `expected_rows` only needs to be a rough estimate.
    """
    shift = 63 - (expected_rows // ROWS_PER_CELL // 2).bit_length()
    observation = Observation()
    cell = F.shiftrightunsigned(F.xxhash64(*by), shift)
    # Scale shuffle partitions with the zone count; otherwise partition size would grow with the table.
    num_zones = 2 ** (64 - shift) >> ZONE_BITS
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), min(2 * num_zones, MAX_AUTO_TASKS)
    )
    bucketed_df = df.withColumns(
        {"_cell": cell, "_zone": F.shiftright(cell, ZONE_BITS)}
    )
    bucketed_df = bucketed_df.hint("rebalance", num_partitions, "_zone")
    sorted_df = bucketed_df.observe(
        observation, F.count("*").alias("rows")
    ).sortWithinPartitions("_zone", "_cell")
    sorted_df.write.option("parquet.block.row.count.limit", ROWS_PER_GROUP).partitionBy(
        "_zone"
    ).parquet(folder)
    return observation.get["rows"], shift


def lookup_hashes(lookup_keys: DataFrame, table_row_count: int) -> list[int] | None:
    """Return the distinct hashes of `lookup_keys`, or None if a full scan would be as cheap.

    The keys must have the same data types as the table's lookup columns.
    """
    max_lookups = min(MOST_LOOKUPS, table_row_count // ROWS_PER_GROUP)
    if not max_lookups:
        return None
    hashes = (
        lookup_keys.select(F.xxhash64(*lookup_keys.columns))
        .distinct()
        .take(max_lookups + 1)
    )
    return [value for (value,) in hashes] if len(hashes) <= max_lookups else None


def read_clustered(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    shift: int,
    hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Read a clustered table, restricted to the cells containing `hashes` if given."""
    df = spark.read.schema(
        StructType([*schema]).add("_cell", "long").add("_zone", "long")
    ).parquet(folder)
    if hashes is not None:
        cells = {value % 2**64 >> shift for value in hashes}
        df = df.filter(
            is_in_integers("_zone", {cell >> ZONE_BITS for cell in cells})
            & is_in_integers("_cell", cells)
        )
    return df.drop("_cell", "_zone")
