"""Versioned, keyed Parquet tables with upserts and atomic multi-table commits.

Storage is append-only and merge-on-read: a table is a base folder plus a few change folders, so a
merge writes only the changed rows. A numbered JSON manifest lists the folders of each version and
is published only after all of them are written. An interrupted merge therefore leaves the previous
version intact, and readers always see a consistent snapshot. Assumes a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from copy import deepcopy
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.functions.columns import (
    Condition,
    ColumnNames,
    to_name_list,
    is_true,
    union_all,
)
from pairsift.operators.keys import keep_last
from pairsift.sources import files
from pairsift.sources.clustering import lookup_hashes, read_clustered, write_clustered
from pairsift.sources.scratch import materialize_with_count, write_with_metrics

MAX_CHANGE_FOLDERS = 8
REWRITE_FRACTION = 0.25
_DELETED_COL = "_deleted"


class VersionedStore:
    """A snapshot of the tables in one folder: the latest version when opened, or this instance's last commit."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        versions = [
            name
            for name in files.list_names(spark, f"{folder}/versions")
            if name[0].isdigit()
        ]
        self._state = (
            files.read_json(spark, f"{folder}/versions/{versions[-1]}")
            if versions
            else {"version": 0, "notes": {}, "tables": {}}
        )
        self._committing = False

    @property
    def is_empty(self) -> bool:
        """Whether nothing has been committed yet."""
        return self._state["version"] == 0

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the tables, such as settings and progress markers."""
        return dict(self._state["notes"])

    def has(self, name: str) -> bool:
        """Return whether the store contains a table with this name."""
        return name in self._state["tables"]

    def row_bound(self, name: str) -> int:
        """Return an upper bound on a table's row count, using only its metadata."""
        table_meta = self._table(name)
        return sum(
            part["rows"] for part in [table_meta["base"], *table_meta["changes"]]
        )

    def read(
        self, name: str, near: DataFrame | None = None, *, with_outdated: bool = False
    ) -> DataFrame:
        """Read a snapshot of a table. Later commits do not affect the returned DataFrame.

        With `near`, a clustered table may skip rows whose clustering columns match no row in `near`.
        With `with_outdated`, the read avoids a shuffle but may include superseded or deleted rows.
        """
        table_meta, hashes = self._table(name), None
        schema = StructType.fromJson(table_meta["schema"])
        if near is not None and table_meta.get("cluster_by"):
            keys_df = near.select(
                [
                    F.col(column).try_cast(schema[column].dataType)
                    for column in table_meta["cluster_by"]
                ]
            )
            hashes = lookup_hashes(keys_df, self.row_bound(name))
        base_df = self._read_part(table_meta["base"], schema, hashes)
        if not table_meta["changes"]:
            return base_df
        if with_outdated:
            all_changes_df = union_all(self._change_parts(table_meta, hashes))
            return base_df.unionByName(
                all_changes_df.filter(~F.col(_DELETED_COL)).drop(_DELETED_COL)
            )
        changes_df = self._net_changes(table_meta, hashes)
        unchanged_df = base_df.join(changes_df, table_meta["key"], "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(
            changes_df.filter(~F.col(_DELETED_COL)).drop(_DELETED_COL)
        )

    def lookup(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key is in `keys_df`. A small key set does not shuffle the table."""
        key = self._table(name)["key"]
        return self.read(name, near=keys_df).join(keys_df.select(key), key, "left_semi")

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[None]:
        """Commit all `replace` and `merge` calls in the block atomically, rolling back on error."""
        previous_state = deepcopy(self._state)
        self._committing = True
        try:
            self.note(**notes)
            yield
            if self._state != previous_state:
                self._write_version()
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._committing = False

    def first_commit(self, **notes: Any) -> AbstractContextManager[None]:
        """Open the commit that initializes the store; raise if it is already initialized."""
        if not self.is_empty:
            raise FileExistsError(f"{self.folder} already holds tables")
        return self.commit(**notes)

    def note(self, **notes: Any) -> None:
        """Add metadata to the current commit."""
        self._require_commit()
        self._state["notes"].update(notes)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        key: ColumnNames,
        *,
        cluster_by: ColumnNames = (),
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Overwrite a table with `rows` and return it. Keys must be unique and non-null.

        `cluster_by` names the key columns used for lookups (see `clustering`). Clustering needs an
        approximate row count, which costs an extra pass unless `expected_rows` is given.
        """
        if not set(to_name_list(cluster_by)) <= set(to_name_list(key)):
            raise ValueError(
                f"table {name} can only be clustered by columns of its key"
            )
        table_meta = {
            "key": to_name_list(key),
            "cluster_by": to_name_list(cluster_by),
            "schema": rows.schema.jsonValue(),
        }
        base_part = self._write_part(name, table_meta, rows, expected_rows)
        self._state["tables"][name] = {**table_meta, "base": base_part, "changes": []}
        return self.read(name)

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: ColumnNames,
        *,
        delete_where: Condition = "false",
        cluster_by: ColumnNames = (),
        expected_rows: int | None = None,
    ) -> DataFrame:
        """Upsert `rows` by key, treating those that match `delete_where` as deletes.

        Keys must be unique. Returns the rows as written, including any columns outside the table's
        schema. A missing table is created with `replace` from the rows that are not deletes.
        """
        is_deleted = is_true(delete_where)
        if not self.has(name):
            return self.replace(
                name,
                rows.filter(~is_deleted),
                key,
                cluster_by=cluster_by,
                expected_rows=expected_rows,
            )
        table_meta = self._table(name)
        if to_name_list(key) != table_meta["key"]:
            raise ValueError(f"table {name} has the key {table_meta['key']}, not {key}")
        schema = StructType.fromJson(table_meta["schema"]).toNullable()
        cast_columns = {
            field.name: F.col(field.name).cast(field.dataType) for field in schema
        }
        changes_df = rows.withColumns({**cast_columns, _DELETED_COL: is_deleted})
        part = self._write_part(name, table_meta, changes_df, expected_rows)
        if part["rows"]:
            table_meta["changes"].append(part)
        if len(table_meta["changes"]) > MAX_CHANGE_FOLDERS:
            self._compact(name)
        return self._read_part(part, changes_df.schema).drop(_DELETED_COL)

    def unused_folders(self) -> list[str]:
        """List data folders this version does not reference. Delete them only when no job is using the store."""
        table_metas = self._state["tables"].values()
        referenced = {
            part["folder"]
            for table_meta in table_metas
            for part in [table_meta["base"], *table_meta["changes"]]
        }
        existing = (
            f"data/{name}"
            for name in files.list_names(self.spark, f"{self.folder}/data")
        )
        return [
            f"{self.folder}/{folder}" for folder in existing if folder not in referenced
        ]

    def _require_commit(self) -> None:
        if not self._committing:
            raise RuntimeError(
                "a store can only be changed inside `with store.commit()`"
            )

    def _table(self, name: str) -> dict[str, Any]:
        if not self.has(name):
            raise FileNotFoundError(f"{self.folder} holds no table {name}")
        return self._state["tables"][name]

    def _change_parts(
        self, table_meta: dict[str, Any], hashes: Sequence[int] | None
    ) -> list[DataFrame]:
        schema = StructType.fromJson(table_meta["schema"]).add(_DELETED_COL, "boolean")
        return [self._read_part(part, schema, hashes) for part in table_meta["changes"]]

    def _net_changes(
        self, table_meta: dict[str, Any], hashes: Sequence[int] | None = None
    ) -> DataFrame:
        change_dfs = self._change_parts(table_meta, hashes)
        if len(change_dfs) == 1:
            return change_dfs[0]
        sequenced_df = union_all(
            df.withColumn("_merge", F.lit(seq)) for seq, df in enumerate(change_dfs)
        )
        return keep_last(sequenced_df, table_meta["key"], "_merge").drop("_merge")

    def _compact(self, name: str) -> None:
        """Compact the change folders into one, or rewrite the base if they exceed `REWRITE_FRACTION` of its rows."""
        table_meta = self._table(name)
        change_count = sum(part["rows"] for part in table_meta["changes"])
        if change_count > REWRITE_FRACTION * table_meta["base"]["rows"]:
            table_meta.update(
                base=self._write_part(
                    name, table_meta, self.read(name), self.row_bound(name)
                ),
                changes=[],
            )
        else:
            table_meta["changes"] = [
                self._write_part(
                    name, table_meta, self._net_changes(table_meta), change_count
                )
            ]

    def _read_part(
        self,
        part: dict[str, Any],
        schema: StructType,
        hashes: Sequence[int] | None = None,
    ) -> DataFrame:
        folder = f"{self.folder}/{part['folder']}"
        if "shift" in part:
            return read_clustered(self.spark, folder, schema, part["shift"], hashes)
        return self.spark.read.schema(schema).parquet(folder)

    def _write_part(
        self,
        name: str,
        table_meta: dict[str, Any],
        rows: DataFrame,
        expected_rows: int | None,
    ) -> dict[str, Any]:
        self._require_commit()
        folder = files.make_unique_path("data", name)
        if not table_meta.get("cluster_by"):
            return {
                "folder": folder,
                "rows": write_with_metrics(rows, f"{self.folder}/{folder}")[1]["rows"],
            }
        if expected_rows is None:
            rows, expected_rows = materialize_with_count(rows)
        row_count, shift = write_clustered(
            rows, f"{self.folder}/{folder}", table_meta["cluster_by"], expected_rows
        )
        return {"folder": folder, "rows": row_count, "shift": shift}

    def _write_version(self) -> None:
        self._state["version"] += 1
        staging_path = files.make_unique_path(f"{self.folder}/versions", "_draft")
        files.write_json(self.spark, staging_path, self._state)
        files.rename(
            self.spark,
            staging_path,
            f"{self.folder}/versions/{self._state['version']:012d}.json",
        )
