"""Tests that recomputed shuffle output, as after executor loss, is consistent with the output of tasks not rerun."""

from contextlib import suppress

import pytest
from py4j.protocol import Py4JJavaError

from pairsift.llm import queries
from tests.support import to_multiset

SHUFFLE_QUERIES = [
    queries.repeated_passages,
    queries.duplicate_classes,
    queries.repeated_bytes,
    queries.language_model_scores,
    queries.embedding_neighbours,
]


class ShuffleTracker:
    """Track the shuffles that a local Spark session registers after this object is created."""

    def __init__(self, spark):
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        self.tracker = spark_env.mapOutputTracker()
        self.executor = spark_env.blockManager().blockManagerId()
        self.earlier = self.known()

    def known(self):
        return set(
            map(int, self.tracker.shuffleStatuses().keys().mkString(" ").split())
        )

    def lose_first_outputs(self):
        for shuffle_id in self.known() - self.earlier:
            # Spark may have cleaned up a completed shuffle since it was listed.
            with suppress(Py4JJavaError):
                self.tracker.unregisterMapOutput(shuffle_id, 0, self.executor)

    def outputs(self):
        return {
            shuffle_id: self.tracker.getNumAvailableOutputs(shuffle_id)
            for shuffle_id in self.known() - self.earlier
        }


@pytest.mark.parametrize("query", SHUFFLE_QUERIES, ids=lambda query: query.__name__)
def test_result_is_unchanged_after_shuffle_output_loss(
    spark, data_root, shuffled_joins, query
):
    shuffles = ShuffleTracker(spark)
    result_df = query(spark, str(data_root / "sf0.01"))
    expected = to_multiset(result_df)
    shuffles.lose_first_outputs()
    remaining_outputs = shuffles.outputs()
    assert expected and to_multiset(result_df) == expected
    assert any(
        num_outputs > remaining_outputs.get(shuffle_id, 0)
        for shuffle_id, num_outputs in shuffles.outputs().items()
    )
