"""All-to-all request/reply exchange between shards and buckets, for a corpus of any size.

Shards have a fixed size, while the number of buckets grows with the corpus. With direct routing, a shard's
messages would shrink to one record each, and a key present in every shard would reach its bucket millions of times.

Above `DIRECT_BUCKETS`, messages are therefore routed through a square grid with about one relay per bucket. A
shard sends only to its own grid row, and each column serves one range of buckets. A relay merges records with
equal keys before forwarding them, and fans each reply out to all requesting shards. This bounds both the
fan-out per sender and the fan-in per key at the square root of the number of buckets.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsift.llm.arrays import assign_buckets, hash_tuples
from pairsift.llm.batches import release_freed_memory
from pairsift.llm.parcels import MessageFormat, deliver
from pairsift.session import choose_task_count

DIRECT_BUCKETS = 2048

Records = SimpleNamespace
SelectedRecords = tuple[np.ndarray, Mapping[str, np.ndarray]]


class ExchangeSpec:
    """Task-side description of an exchange: the shard and relay request formats and the merge function.

    `merge` takes a relay's records, which include a `bucket` field, and returns the buckets and fields to forward.
    `side` is the side length of the relay grid, or 0 for direct routing.
    """

    def __init__(
        self,
        buckets: int,
        request: MessageFormat,
        forwarded: MessageFormat,
        merge: Callable[[Records], SelectedRecords],
    ) -> None:
        self.buckets = buckets
        self.request = request
        self.forwarded = forwarded
        self.merge = merge
        self.side = math.isqrt(buckets - 1) + 1 if buckets > DIRECT_BUCKETS else 0

    @property
    def schema(self) -> str:
        """The output schema of `ask`."""
        return self.labelled(self.request).schema

    def labelled(self, message_format: MessageFormat) -> MessageFormat:
        """Add a `lane` field, the bucket's offset within its grid column, to the format if relays are used."""
        return (
            message_format.with_fields(lane=np.uint16) if self.side else message_format
        )

    def ask(self, shard: int, buckets: np.ndarray, **fields: np.ndarray) -> pa.Table:
        """Pack a shard's request messages, given the target bucket of each record."""
        if not self.side:
            return self.request.pack(shard, buckets, **fields)
        columns, lanes = np.divmod(buckets.astype(np.int64), self.side)
        relays = (
            assign_buckets(hash_tuples(np.array([shard])), self.side) * self.side
            + columns
        )
        return self.labelled(self.request).pack(shard, relays, lane=lanes, **fields)

    def forward(self, relay: int, messages: pa.Table) -> pa.Table:
        """Merge a relay's requests and pack them for the buckets in its column."""
        buckets, fields = self.merge(self._at_relay(relay, messages))
        return self.forwarded.pack(relay, buckets, **fields)

    def gathered(self, messages: pa.Table) -> Records:
        """Unpack a bucket's requests. Replies go to each record's `sender`, which is a shard or a relay."""
        return (self.forwarded if self.side else self.request).unpack(messages)

    def hand_back(
        self,
        reply_format: MessageFormat,
        fan_out: Callable[[Records, Records], SelectedRecords],
        requests: pa.Table,
        replies: pa.Table,
    ) -> pa.Table:
        """Pack a relay's replies for its shards. `fan_out` returns a mask of the answered requests and their reply fields."""
        relay = requests["target"][0].as_py()
        records = self._at_relay(relay, requests)
        is_answered, fields = fan_out(records, reply_format.unpack(replies))
        return self.labelled(reply_format).pack(
            relay, records.sender[is_answered], lane=records.lane[is_answered], **fields
        )

    def received(self, reply_format: MessageFormat, messages: pa.Table) -> Records:
        """Unpack a shard's replies as if routed directly: ordered by bucket (their `sender`), then by request order."""
        records = self.labelled(reply_format).unpack(messages)
        if not self.side:
            return records
        records.sender = records.sender % self.side * self.side + records.lane
        order = np.argsort(records.sender, kind="stable")
        return Records(
            **{name: values[order] for name, values in vars(records).items()}
        )

    def _at_relay(self, relay: int, messages: pa.Table) -> Records:
        records = self.labelled(self.request).unpack(messages)
        return Records(
            bucket=relay % self.side * self.side + records.lane.astype(np.int64),
            **vars(records),
        )


def shuffle_to_buckets(route: ExchangeSpec, requests: DataFrame) -> DataFrame:
    """Route the shards' requests to their buckets. The result is already partitioned by `target`."""
    if route.side:
        requests = deliver(
            repartition_round_robin(route, requests),
            route.forward,
            route.forwarded.schema,
        )
    return repartition_round_robin(route, requests)


def shuffle_to_shards(
    route: ExchangeSpec,
    requests: DataFrame,
    replies: DataFrame,
    reply_format: MessageFormat,
    fan_out: Callable[[Records, Records], SelectedRecords],
) -> DataFrame:
    """Route the buckets' `replies` back to the shards that sent `requests`; see `ExchangeSpec.hand_back`."""

    def route_replies(relay_requests: pa.Table, relay_replies: pa.Table) -> pa.Table:
        result = route.hand_back(reply_format, fan_out, relay_requests, relay_replies)
        release_freed_memory()
        return result

    if not route.side:
        return replies
    grouped_requests, grouped_replies = (
        repartition_round_robin(route, messages).groupBy("target")
        for messages in (requests, replies)
    )
    return grouped_requests.cogroup(grouped_replies).applyInArrow(
        route_replies, route.labelled(reply_format).schema
    )


def repartition_round_robin(
    route: ExchangeSpec, rows: DataFrame, by: str = "target"
) -> DataFrame:
    """Assign buckets or relays round-robin to a task count sized for the corpus. Hash partitioning would be uneven."""
    num_tasks = choose_task_count(rows.sparkSession, route.buckets, 1, 1)
    return rows.withColumn(by, F.col(by).cast("int")).repartitionById(num_tasks, by)
