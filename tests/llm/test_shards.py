"""Tests that shards are joined with their responses in evenly sized tasks."""

import pyarrow as pa

from pairsift.llm.shards import ShardedTable
from tests.support import count_rows_per_partition


def test_shards_from_skewed_partitions_are_balanced_across_tasks(spark):
    def emit_first_doc_id(shard):
        return pa.table({"target": [shard.number], "first": [shard.doc_ids()[0]]})

    def check_response(shard, responses):
        return pa.table(
            {"is_own": [responses["first"].to_pylist() == [shard.doc_ids()[0]]]}
        )

    ids_df = spark.range(0, 4000, numPartitions=10).filter(
        "id < 800 OR id > 2400 AND id % 50 = 0"
    )
    shards = ShardedTable.of(
        ids_df.selectExpr("id AS doc_id", "repeat('x', 36) AS text"), 1000
    ).in_tasks_of(4000)
    joined_df = shards.map_with(
        shards.map(emit_first_doc_id, "target BIGINT, first BIGINT"),
        check_response,
        "is_own BOOLEAN",
    )
    partition_sizes = count_rows_per_partition(joined_df.filter("is_own"))
    assert (
        len(partition_sizes) == shards.deal.tasks
        and max(partition_sizes) - min(partition_sizes) <= 1
        and sum(partition_sizes) == shards.table.count()
    )
