"""A day-partitioned archive whose key lookups skip partitions that cannot contain the keys.

Each batch is committed atomically as an immutable load directory:

    load-000001/rows/archive_day=2025-02-03/    a partition ("shelf"): one day's rows, sorted by key
    load-000001/filters/                        a membership filter per partition, sized by its key count
    load-000001/_archive.json                   the schema and all partitions up to this load

Late-arriving rows go to a separate partition for their day in a later load. Assumes a single writer.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from pairsift.operators.sized_filter import GroupFilters, SizedFilter
from pairsift.operators.skew import chunked_join
from pairsift.sources import files
from pairsift.sources.publish import publishing
from pairsift.sources.scratch import (
    materialize_with_count,
    new_scratch_path,
    scratch_scope,
)

# Any lookup key can be a false positive for a partition, so keep this well below 1 / (number of lookup keys).
FALSE_POSITIVE_RATE = 1e-4

_DAY_COL = "archive_day"
_UNKNOWN_DAY = "unknown"
_METADATA_FILE = "_archive.json"


class DayArchive:
    """An archive partitioned by the `day` date column and looked up by `key`.

    Rows with the same `row_id` must be exact duplicates, and are stored once.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, row_id: str) -> None:
        self.spark = spark
        self.folder = folder
        self.key = key
        self.row_id = row_id
        self._loads = [
            name for name in files.list_names(spark, folder) if name.startswith("load-")
        ]
        self._description = {"key": key, "shelves": [], "block_counts": []}
        if self._loads:
            self._description = files.read_json(
                spark, f"{folder}/{self._loads[-1]}/{_METADATA_FILE}"
            )
        if self._description["key"] != key:
            raise ValueError(
                f"the filters in {folder} are of {self._description['key']}, not of {key}"
            )

    @property
    def shelves(self) -> list[str]:
        """The partition directories, relative to the archive root."""
        return list(self._description["shelves"])

    def add(
        self, df: DataFrame, false_positive_rate: float = FALSE_POSITIVE_RATE
    ) -> None:
        """Append rows that are not archived yet. Deduplication reads only the days present in `df`."""
        batch = df.withColumn(
            _DAY_COL, F.coalesce(F.col("day").cast("string"), F.lit(_UNKNOWN_DAY))
        )
        with scratch_scope(self.spark):
            if self._loads:
                existing = self.read(
                    day for (day,) in batch.select(_DAY_COL).distinct().collect()
                )
                if existing.dtypes != df.dtypes:
                    raise ValueError(
                        f"the archive has the columns {existing.dtypes}, not {df.dtypes}"
                    )
                batch, new_row_count = materialize_with_count(
                    batch.join(existing, self.row_id, "left_anti")
                )
                if not new_row_count:
                    return
            self._publish(batch, df.schema.toNullable(), false_positive_rate)

    def read(self, days: Iterable[date | str | None] | None = None) -> DataFrame:
        """Read the rows for the given days, or the whole archive if `days` is None."""
        if days is None:
            return self._read(self.shelves)
        day_values = {_UNKNOWN_DAY if day is None else str(day) for day in days}
        return self._read(
            [
                partition
                for partition in self.shelves
                if partition.rpartition("=")[2] in day_values
            ]
        )

    def shelves_for(self, lookup_keys: DataFrame) -> list[str]:
        """Return the partitions that may contain any of `lookup_keys`, reading only the membership filters."""
        self._require_loads()
        filter_dirs = [f"{self.folder}/{load}/filters" for load in self._loads]
        latest_filters = GroupFilters.load(self.spark, filter_dirs[-1])
        blocks = self.spark.read.schema(latest_filters.blocks.schema).parquet(
            *filter_dirs
        )
        filters = replace(
            latest_filters,
            blocks=blocks,
            block_counts=self._description["block_counts"],
        )
        candidates = (
            filters.candidate_groups(lookup_keys.select(self.key).distinct(), self.key)
            .select("shelf")
            .distinct()
        )
        return sorted(partition for (partition,) in candidates.collect())

    def fetch(
        self, lookup_keys: DataFrame, *, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return the rows whose key is in `lookup_keys`. Partitions pruned by `shelves_for` are never listed.

        A semi join on the exact keys removes false positives. If the keys are too large to
        broadcast, a membership filter built from them drops non-matching rows before the shuffle.
        """
        keys, is_small = broadcast_if_small(
            lookup_keys.select(self.key).dropna().distinct(), max_broadcast_bytes
        )
        rows = self._read(self.shelves_for(keys))
        if is_small:
            return rows.join(keys, self.key, "left_semi").select(rows.columns)
        key_filter = SizedFilter.build(
            keys, self.key, new_scratch_path(self.spark, "wanted-keys")
        )
        candidates = key_filter.screen(rows, self.key) if key_filter.fits() else rows
        return chunked_join(candidates, keys, self.key, "left_semi", like=rows).select(
            rows.columns
        )

    def _publish(
        self, batch: DataFrame, schema: StructType, false_positive_rate: float
    ) -> None:
        """Commit a new load. A single range shuffle deduplicates rows and splits large days or hot keys across files."""
        load = f"load-{len(self._loads) + 1:06d}"
        with publishing(self.spark, f"{self.folder}/{load}") as staging_dir:
            deduplicated = batch.repartitionByRange(
                _DAY_COL, self.key, self.row_id
            ).distinct()
            deduplicated.sortWithinPartitions(_DAY_COL, self.key).write.partitionBy(
                _DAY_COL
            ).parquet(f"{staging_dir}/rows")
            keys = self.spark.read.schema(
                batch.select(self.key, _DAY_COL).schema
            ).parquet(f"{staging_dir}/rows")
            keys = keys.select(
                self.key,
                F.concat(F.lit(f"{load}/rows/{_DAY_COL}="), _DAY_COL).alias("shelf"),
            )
            filters = GroupFilters.build(
                keys, self.key, "shelf", f"{staging_dir}/filters", false_positive_rate
            )
            new_partitions = (
                name
                for name in files.list_names(self.spark, f"{staging_dir}/rows")
                if name.startswith(_DAY_COL)
            )
            metadata = {
                "key": self.key,
                "schema": schema.jsonValue(),
                "shelves": self.shelves
                + [f"{load}/rows/{name}" for name in new_partitions],
                "block_counts": sorted(
                    {*self._description["block_counts"], *filters.block_counts}
                ),
            }
            files.write_json(self.spark, f"{staging_dir}/{_METADATA_FILE}", metadata)
        self._loads.append(load)
        self._description = metadata

    def _read(self, partitions: list[str]) -> DataFrame:
        self._require_loads()
        reader = self.spark.read.schema(
            StructType.fromJson(self._description["schema"])
        )
        return reader.parquet(
            *(f"{self.folder}/{partition}" for partition in partitions)
        )

    def _require_loads(self) -> None:
        if not self._loads:
            raise FileNotFoundError(f"{self.folder} holds no archive")
