"""Incrementally maintained timeline periods that tolerate late, out-of-order and duplicate events.

A key's new events cannot affect anything before the earliest of them, the key's cutoff (`cut`). An update reads
only the affected keys, aggregates each key's earlier events into its state at the cutoff, and replays from there.
A hot key that receives events constantly therefore has its history scanned, but only its recent events sorted.
The replayed periods are then spliced onto those that started before the cutoff.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.operators.skew import chunked_join
from pairsift.operators.timelines import Timeline, precedes
from pairsift.sources.scratch import materialize, materialize_with_count
from pairsift.sources.store import VersionedStore

_STATUS_EXPR = """CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' WHEN was <> now THEN 'altered' END"""
_REVISION_COLUMNS = (
    "status",
    "now.valid_from",
    "now.valid_to",
    "was.valid_from AS was_from",
    "was.valid_to AS was_to",
)


class StoredPeriods:
    """The `events` and `periods` tables of a store, both clustered by key. Write only within a commit."""

    def __init__(self, store: VersionedStore, condition: str) -> None:
        self.store = store
        self.condition = condition

    def create(self, timeline: Timeline) -> None:
        """Store the initial events and the periods during which their values satisfy the condition."""
        key = list(timeline.key)
        events = self.store.replace(
            "events", _get_distinct_events(timeline), [*key, "event"], cluster_by=key
        )
        periods = _to_timeline(events, timeline).periods(self.condition)
        self.store.replace("periods", periods, [*key, "period"], cluster_by=key)

    def update(self, batch: Timeline) -> DataFrame:
        """Add events; return (*key, period, status, valid_from, valid_to, was_from, was_to) for each changed period.

        The status is `added`, `removed` or `altered`. Periods are compared by number, so inserting an earlier
        period alters all later ones. Events that are already stored are ignored and trigger no replay.
        """
        key = list(batch.key)
        event_key = [*batch.key, "event"]
        incoming = materialize(_get_distinct_events(batch))
        new_events, count = materialize_with_count(
            incoming.join(self.store.lookup("events", incoming), event_key, "left_anti")
        )
        if not count:
            return _diff_periods(self.read().limit(0), self.read().limit(0), key)
        self.store.merge("events", new_events, event_key, expected_rows=count)

        cutoffs = materialize(
            new_events.groupBy(key).agg(F.min("event").getField("since").alias("cut"))
        )
        recent = _to_timeline(self.store.read("events", near=cutoffs), batch).from_cuts(
            cutoffs
        )
        replayed = replace(recent, events=materialize(recent.events)).periods(
            self.condition
        )
        old_periods = materialize(
            chunked_join(self.store.read("periods", near=cutoffs), cutoffs, key)
        )
        affected = old_periods.filter(
            F.isnull("valid_to") | ~precedes("valid_to", "cut")
        )
        revisions = _diff_periods(
            affected, _spliced(old_periods, materialize(replayed), key), key
        )
        return self.store.merge(
            "periods", revisions, [*key, "period"], delete_where="status = 'removed'"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the rows of `Timeline.periods`, optionally filtered to `keys`, which skips most other data."""
        periods = self.store.read("periods", near=keys)
        return (
            periods if keys is None else periods.join(keys, keys.columns, "left_semi")
        )


def _get_distinct_events(timeline: Timeline) -> DataFrame:
    """Return deduplicated (*key, event) rows. The event is a struct so that duplicates with null fields compare equal."""
    return timeline.events.select(
        *timeline.key, F.struct("since", "_rank", *timeline.values).alias("event")
    ).distinct()


def _to_timeline(events: DataFrame, like: Timeline) -> Timeline:
    return replace(like, events=events.select(*like.key, "event.*"))


def _spliced(old_periods: DataFrame, replayed: DataFrame, key: list[str]) -> DataFrame:
    """Renumber the replayed periods to follow those closed before the cutoff, restoring the start of one that spans it."""
    started_before_cutoff = old_periods.filter(precedes("valid_from", "cut")).groupBy(
        key
    )
    prior_stats = started_before_cutoff.agg(
        F.expr("count_if(valid_to < cut) AS settled"),
        F.max("valid_from").alias("last_from"),
    )
    valid_from_expr = "coalesce(valid_from, last_from) AS valid_from"
    joined = chunked_join(replayed, prior_stats, key, "left")
    return joined.selectExpr(
        *key, "int(period + zeroifnull(settled)) AS period", valid_from_expr, "valid_to"
    )


def _diff_periods(
    old_periods: DataFrame, new_periods: DataFrame, key: list[str]
) -> DataFrame:
    bounds = F.struct("valid_from", "valid_to")
    old, new = (
        df.select(*key, "period", bounds.alias(name))
        for df, name in ((old_periods, "was"), (new_periods, "now"))
    )
    joined = old.join(new, [*key, "period"], "full").withColumn(
        "status", F.expr(_STATUS_EXPR)
    )
    return joined.filter("status IS NOT NULL").selectExpr(
        *key, "period", *_REVISION_COLUMNS
    )
