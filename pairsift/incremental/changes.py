"""The first step of every incremental update: upsert the incoming rows that are newer than the stored ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.operators.keys import keep_last
from pairsift.sources.scratch import materialize_with_count
from pairsift.sources.store import VersionedStore


def upsert_if_newer(
    store: VersionedStore,
    table: str,
    incoming: DataFrame,
    key: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Upsert the latest incoming row per key if it is newer than the stored row, ordered by `version_cols`.

    Returns the upserted rows, each with the row it replaced in the struct `old` (null for a new
    key). The stored table is only scanned for the incoming keys, and is not rewritten.
    """
    latest, count = materialize_with_count(keep_last(incoming, key, version_cols))
    stored = store.lookup(table, latest)
    joined = latest.join(
        stored.select(*key, F.struct(*stored.columns).alias("old")), list(key), "left"
    )
    is_newer = F.struct(*version_cols) > F.struct(
        *[f"old.{name}" for name in version_cols]
    )
    return store.merge(
        table, joined.filter(F.col("old").isNull() | is_newer), key, expected_rows=count
    )
