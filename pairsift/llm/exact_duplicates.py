"""Find and drop documents with identical text, with no risk of hash collisions.

Each text is reduced to a compact content id (see `block_names`), and only the ids are grouped. Very large
duplicate groups are partially aggregated within tasks, and their results are joined back in chunks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.llm.block_names import BLOCK_BYTES, PIECE_BYTES, assign_content_ids
from pairsift.operators.skew import ProfiledTable
from pairsift.sources.scratch import materialize_with_metrics

Normaliser = Callable[[Column], Column] | None

_CONTENT_KEY = ["name", "level"]
_RESULT_COLUMNS = ("keep_id", "group_size", "kept")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, including leading and trailing runs."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = collapse_whitespace,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each (doc_id, text, ...) row with its duplicate group's `keep_id` and `group_size`, and a `kept` flag.

    Full texts are compared after applying `normalise`, unless it is None; null text is treated as empty.
    Exactly one row per group is kept: the one with the lowest id, with nulls last and ties broken by
    read order. Identical rows count separately. The result columns overwrite input columns with the
    same names, other columns pass through, and empty input gives empty output.
    """
    indexed_docs, duplicate_flags = _judge(
        docs.drop(*_RESULT_COLUMNS), normalise, block_bytes
    )
    return indexed_docs.join(duplicate_flags, "row").select(
        "document.*", *_RESULT_COLUMNS
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = collapse_whitespace,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that `mark_exact_duplicates` flags as kept, with all columns unchanged."""
    indexed_docs, duplicate_flags = _judge(docs, normalise, block_bytes)
    return indexed_docs.join(
        duplicate_flags.filter("NOT kept"), "row", "left_anti"
    ).select("document.*")


def _judge(
    docs: DataFrame, normalise: Normaliser, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Flag duplicates, returning the DataFrames (row, document) and (row, *_RESULT_COLUMNS).

    Row ids are materialized so that a task retry cannot reassign them.
    """
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    indexed_docs, metrics = materialize_with_metrics(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct("*").alias("document"),
        ),
        size=F.sum(F.octet_length(text).cast("bigint") + PIECE_BYTES),
    )
    content = (normalise(text) if normalise else text).cast("binary").alias("content")
    contents = indexed_docs.select("row", "document.doc_id", content)
    content_ids = ProfiledTable.of(
        assign_content_ids(contents, metrics["size"] or 0, block_bytes), _CONTENT_KEY
    )
    groups = content_ids.rows.groupBy(_CONTENT_KEY).agg(
        F.expr("min(struct(doc_id IS NULL AS nameless, doc_id, row)) AS keeper"),
        F.count("*").alias("group_size"),
    )
    joined = content_ids.plan(_CONTENT_KEY).join(content_ids.rows, groups.hint("merge"))
    return indexed_docs, joined.selectExpr(
        "row", "keeper.doc_id AS keep_id", "group_size", "row = keeper.row AS kept"
    )
