"""Tests for message batching, bounded fan-in and response routing with a terabyte-scale bucket count."""

from collections import Counter

import numpy as np
import pyarrow as pa

from pairsift.llm.arrays import factorize, find_runs
from pairsift.llm.exchange import DIRECT_BUCKETS, ExchangeSpec, repartition_round_robin
from pairsift.llm.parcels import KeyLookup, MessageFormat, deliver
from tests.support import get_physical_plan, count_rows_per_partition

NUM_BUCKETS = 2**40 // 2**23
COUNTS = MessageFormat(key=np.uint64, count=np.int64)
TOTALS = MessageFormat(total=np.int64)
SKEWED_KEY = 7


def merge(sent):
    lookup = KeyLookup(sent.key, NUM_BUCKETS)
    return lookup.targets, {
        "key": lookup.keys,
        "count": np.bincount(lookup.codes, sent.count),
    }


def spread(sent, answers):
    return np.ones(len(sent.key), bool), {
        "total": KeyLookup(sent.key, NUM_BUCKETS).per_value(answers.total)
    }


ROUTE = ExchangeSpec(NUM_BUCKETS, COUNTS, COUNTS, merge)


def ask(shard, keys):
    lookup = KeyLookup(keys, NUM_BUCKETS)
    return ROUTE.ask(
        shard, lookup.targets, key=lookup.keys, count=np.bincount(lookup.codes)
    )


def group_by_target(tables):
    messages = pa.concat_tables(tables).sort_by("target")
    targets = messages["target"].to_numpy()
    return {
        int(targets[start]): messages.slice(start, count)
        for start, count in zip(*find_runs(targets))
    }


def test_shard_batches_keys_into_few_large_messages():
    messages = ask(5 << 18, np.arange(300_000, dtype=np.uint64))
    assert len(messages) <= ROUTE.side == 363
    assert np.median([len(keys) // 8 for keys in messages["key"].to_pylist()]) > 700
    assert ExchangeSpec(DIRECT_BUCKETS, COUNTS, COUNTS, merge).side == 0


def test_skewed_key_reaches_its_bucket_once_per_relay_row():
    relays = group_by_target(
        ask(partition << 18, np.array([SKEWED_KEY], np.uint64))
        for partition in range(4000)
    )
    assert max(map(len, relays.values())) < 3 * 4000 / ROUTE.side
    (bucket,) = group_by_target(
        ROUTE.forward(*relay) for relay in relays.items()
    ).values()
    assert len(bucket) <= ROUTE.side and ROUTE.gathered(bucket).count.sum() == 4000


def test_each_shard_receives_global_totals_for_its_keys():
    def respond_with_totals(bucket, messages):
        sent = ROUTE.gathered(messages)
        _, codes = factorize(sent.key)
        return TOTALS.pack(
            bucket, sent.sender, total=np.bincount(codes, sent.count)[codes]
        )

    shards = dict(
        enumerate(
            np.random.default_rng(1).integers(150, size=(60, 20)).astype(np.uint64)
        )
    )
    totals = Counter(np.concatenate(list(shards.values())).tolist())
    relays = group_by_target(ask(*shard) for shard in shards.items())
    buckets = group_by_target(ROUTE.forward(*relay) for relay in relays.items())
    relay_responses = group_by_target(
        respond_with_totals(*bucket) for bucket in buckets.items()
    )
    shard_responses = group_by_target(
        ROUTE.hand_back(TOTALS, spread, requests, relay_responses[relay])
        for relay, requests in relays.items()
    )
    for shard, keys in shards.items():
        actual = KeyLookup(keys, NUM_BUCKETS).per_value(
            ROUTE.received(TOTALS, shard_responses[shard]).total
        )
        assert actual.tolist() == [totals[key] for key in keys.tolist()]


def test_assigns_one_partition_per_bucket_in_a_single_shuffle(spark):
    partitioned_df = repartition_round_robin(
        ExchangeSpec(20, COUNTS, COUNTS, merge),
        spark.range(200).selectExpr("id % 20 AS target"),
    )
    counts_df = deliver(
        partitioned_df, lambda _, group: pa.table({"rows": [len(group)]}), "rows BIGINT"
    )
    assert (
        get_physical_plan(counts_df).count("Exchange") == 1
        and count_rows_per_partition(counts_df) == [1] * 20
    )
