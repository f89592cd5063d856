"""Repair chat transcripts with the minimum-cost edits that make user and assistant turns alternate.

Conversations are processed in parts of bounded size, and most fit in a single part. Longer ones are
sorted across tasks. Each part is reduced to a transfer matrix (see `turn_edits`), a tree of matrix
products finds the optimal entry and exit state of each part, and the parts are then repaired
independently. The edits do not depend on how a conversation is split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from pairsift.llm.batches import map_batches
from pairsift.llm.turn_edits import (
    START_TO_START_CELL,
    EditCosts,
    EditRules,
    backtrack_cells,
    chain_product,
)
from pairsift.operators.ordering import with_positions
from pairsift.operators.skew import chunked_join
from pairsift.sources.scratch import materialize, materialize_with_metrics

DEFAULT_COSTS = EditCosts()
PART_BYTES = 2**20
# Fixed overhead added to each turn's size, so the number of turns per part is also bounded.
TURN_BYTES = 2**10
FAN_IN = 1024
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_MAX_GAPS = 2**63 - 1
_FAULT_EXPR = r"""CASE WHEN text NOT RLIKE r'[^\x20\x09-\x0D]' THEN 'blank'
                  WHEN repeats THEN 'duplicate'
                  WHEN text NOT RLIKE r'[.!?][\x20\x09-\x0D]*+\z' THEN 'truncated' END"""
_ROLE_SYMBOL_EXPR = "if(left(one.role, 1) IN ('s', 'u', 'a'), left(one.role, 1), 'o')"
_SYMBOLS_EXPR = f"""array_join(transform(turns, one -> CASE
    WHEN one.fault IS NULL THEN {_ROLE_SYMBOL_EXPR} WHEN one.fault = 'truncated' THEN upper({_ROLE_SYMBOL_EXPR}) ELSE 'x'
END), '')"""
_ILLEGAL_TRANSITIONS_EXPR = """bigint(size(filter(turns, (one, place) ->
    left(if(place = 0, previous.role, turns[place - 1].role), 1) || left(one.role, 1) NOT IN ('su', 'ua', 'au')
)))"""
_GAP_COUNT_EXPR = f"""bigint(least({_MAX_GAPS}, zeroifnull(
    array_max(turns.turn) - coalesce(previous.turn, cast(array_min(turns.turn) AS DECIMAL(20)) - 1)
    - size(array_except(array_compact(turns.turn), array(previous.turn)))
)))"""
_STEPS_EXPR = """transform(plan.edits, step -> named_struct(
    'edit', step.edit,
    'fault', if(step.edit = 'I', NULL, turns[step.place].fault),
    'turn', if(step.edit = 'I', NULL, turns[step.place].turn),
    'role', coalesce(step.role, turns[step.place].role),
    'text', if(step.edit = 'I', '', turns[step.place].text)
))"""


def repair_conversations(
    turns: DataFrame, costs: EditCosts = DEFAULT_COSTS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair (conv_id, turn, role, text) rows, returning (conv_id, part, is_whole, gaps, illegal, cost, steps) per part.

    `steps` is an array of (edit, fault, turn, role, text), where an edit is K (keep), R (reassign role),
    D (delete) or I (insert an empty turn). Cost ties are broken by the lexicographic order of the edits.
    A turn's fault is the first match among `blank`, `duplicate` (same role and text as an earlier turn) and
    `truncated` (does not end in `.`, `!` or `?`); blank and duplicate turns are always deleted. Roles are
    compared by first letter. `gaps` counts missing turn numbers and `illegal` counts invalid role transitions.

    Turns are ordered by number (nulls first), role and text, so a repeated row is a duplicate. A null role or
    text is treated as a single space, and rows with a null id form one conversation. Texts are never
    truncated, other columns are ignored, and empty input gives empty output. `part_bytes` does not affect
    the edits.
    """
    role, text = (
        F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(" "))
        for name in ("role", "text")
    )
    size = F.octet_length(text).cast("bigint") + F.octet_length(role) + TURN_BYTES
    rows = turns.select(
        F.struct("conv_id"), F.col("turn").cast("bigint"), role, text, size
    )
    rows = rows.toDF("chat", *_TURN_SORT_COLUMNS, "size")
    rules = EditRules(costs)

    sizes = rows.groupBy("chat").agg(F.sum("size").alias("bytes"))
    long_chats, metrics = materialize_with_metrics(
        sizes.where(F.col("bytes") > part_bytes), bytes=F.sum("bytes")
    )
    if not metrics["rows"]:
        return _repair_parts(_group_short_conversations(rows), rules, is_whole=True)
    long_chats = long_chats.select("chat")
    whole_parts = _group_short_conversations(
        chunked_join(rows, long_chats, "chat", "left_anti")
    )
    split_parts = _split_long_conversations(
        chunked_join(rows, long_chats, "chat", "left_semi"),
        rules,
        part_bytes,
        metrics["bytes"],
    )
    return _repair_parts(whole_parts, rules, is_whole=True).union(
        _repair_parts(split_parts, rules, is_whole=False)
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return (conv_id, part, place, edit, fault, turn, role, text) per repaired turn; (part, place) is the sort key."""
    steps = repairs.select(
        "conv_id", "part", F.posexplode("steps").alias("place", "step")
    )
    return steps.select("conv_id", "part", "place", "step.*").where("edit <> 'D'")


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return (conv_id, *COUNT_COLUMNS, audit, repaired_sha256) for each conversation.

    `audit` lists all edits in order, and `repaired_sha256` is the digest of the repaired `role:text` lines.
    SHA-256 is sequential, so the parts of a long conversation are streamed through one task, batch by batch.
    """
    lines_expr = "transform(filter(steps, step -> step.edit <> 'D'), step -> step.role || ':' || step.text)"
    fault_counts = {
        fault: F.expr(f"bigint(size(filter(steps.fault, fault -> fault = '{fault}')))")
        for fault in FAULT_TYPES
    }
    parts = repairs.withColumns(
        {
            **fault_counts,
            "audit": F.array_join("steps.edit", ""),
            "lines": F.array_join(F.expr(lines_expr), "\n"),
        }
    )
    whole_reports = parts.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    schema = whole_reports.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for conv_id, conv_parts in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_summarise_parts(conv_parts)}], arrow_schema
            )

    split_parts = parts.where("NOT is_whole").select(
        "conv_id", "part", *COUNT_COLUMNS, "audit", "lines"
    )
    sorted_parts = split_parts.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return whole_reports.union(map_batches(sorted_parts, summarise_batches, schema))


def _group_short_conversations(rows: DataFrame) -> DataFrame:
    """Group each conversation into a single part. Every conversation must fit within the part size limit."""
    is_duplicate = (
        F.row_number().over(Window.partitionBy("chat", "role", "text").orderBy("turn"))
        > 1
    )
    parts = (
        rows.repartition("chat")
        .withColumn("repeats", is_duplicate)
        .groupBy("chat")
        .agg(_collect_sorted_turns())
    )
    null_previous_expr = "cast(NULL AS STRUCT<turn: BIGINT, role: STRING>) AS previous"
    return parts.selectExpr(
        "*",
        "0L AS part",
        null_previous_expr,
        f"{_SYMBOLS_EXPR} || '$' AS symbols",
        f"{START_TO_START_CELL} AS cell",
    )


def _split_long_conversations(
    rows: DataFrame, rules: EditRules, part_bytes: int, size: int
) -> DataFrame:
    """Split long conversations into parts, each with its `previous` turn and `cell`, plus an empty final part."""
    with_origin = rows.withColumn("origin", F.spark_partition_id())
    positioned = with_positions(
        with_origin, "chat", *_TURN_SORT_COLUMNS, "origin", running_sum_of="size"
    )
    content_hash_expr = (
        "unhex(sha2(length(role) || ':' || role || text, 256)) AS content"
    )
    part_expr = f"(running_sum - size) div {part_bytes} AS part"
    positioned = materialize(
        positioned.selectExpr(
            "chat", *_TURN_SORT_COLUMNS, "position", part_expr, content_hash_expr
        )
    )

    first_positions = positioned.groupBy("chat", "content").agg(
        F.min("position").alias("first")
    )
    flagged = chunked_join(positioned, first_positions, ["chat", "content"]).withColumn(
        "repeats", F.expr("position > first")
    )
    bounds = F.min("position").alias("start"), (F.max("position") + 1).alias("end")
    last_turn = F.max_by(F.struct("turn", "role"), "position").alias("last")
    data_parts = flagged.groupBy("chat", "part").agg(
        _collect_sorted_turns(), *bounds, last_turn
    )
    data_parts = materialize(data_parts.withColumn("symbols", F.expr(_SYMBOLS_EXPR)))

    last_part = size // part_bytes + 1
    sentinel_parts = (
        data_parts.select("chat")
        .distinct()
        .selectExpr("chat", f"{last_part}L AS part", "'$' AS symbols")
    )
    parts = data_parts.unionByName(
        sentinel_parts.withColumn("turns", F.array()), allowMissingColumns=True
    )
    cells = _find_optimal_cells(
        parts.select("chat", "part", rules.matrix("symbols").alias("matrix")), last_part
    )
    predecessors = data_parts.selectExpr("chat", "end AS start", "last AS previous")
    previous_turns = (
        data_parts.select("chat", "part", "start")
        .join(predecessors, ["chat", "start"])
        .drop("start")
    )
    return parts.join(
        cells.join(previous_turns, ["chat", "part"], "left"), ["chat", "part"]
    )


def _find_optimal_cells(matrices: DataFrame, last_part: int) -> DataFrame:
    """Return (chat, part, cell), the cell that the optimal repair uses in each (chat, part, matrix) row.

    Matrices are multiplied recursively in groups of at most `FAN_IN`.
    """
    members = F.sort_array(F.collect_list(F.struct("part", "matrix"))).alias("members")
    groups = matrices.groupBy("chat", F.expr(f"part div {FAN_IN} AS parent")).agg(
        members
    )
    groups = groups.selectExpr(
        "chat",
        "parent AS part",
        "members.part AS parts",
        "flatten(members.matrix) AS chain",
    )
    if last_part < FAN_IN:
        groups = groups.withColumn("cell", F.lit(START_TO_START_CELL))
    else:
        groups = materialize(groups)
        products = groups.select("chat", "part", chain_product("chain").alias("matrix"))
        groups = groups.join(
            _find_optimal_cells(products, last_part // FAN_IN), ["chat", "part"]
        )
    backtracked = groups.select(
        "chat", "parts", backtrack_cells("chain", "cell").alias("cells")
    )
    return materialize(
        backtracked.selectExpr(
            "chat", "inline(arrays_zip(parts, cells)) AS (part, cell)"
        )
    )


def _collect_sorted_turns() -> Column:
    turn = F.struct(*_TURN_SORT_COLUMNS, "repeats", F.expr(_FAULT_EXPR).alias("fault"))
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _repair_parts(parts: DataFrame, rules: EditRules, *, is_whole: bool) -> DataFrame:
    count_exprs = (
        f"{_GAP_COUNT_EXPR} AS gaps",
        f"{_ILLEGAL_TRANSITIONS_EXPR} AS illegal",
        "plan.cost",
    )
    planned = parts.withColumn("plan", rules.plan("symbols", "cell"))
    return planned.selectExpr(
        "chat.conv_id",
        "part",
        f"{is_whole} AS is_whole",
        *count_exprs,
        f"{_STEPS_EXPR} AS steps",
    )


def _summarise_parts(parts: Iterable[dict[str, Any]]) -> dict[str, Any]:
    totals, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        totals = {
            name: min(total + part[name], _MAX_GAPS) for name, total in totals.items()
        }
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"].encode())
            separator = b"\n"
    return {**totals, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
