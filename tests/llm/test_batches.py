"""Tests that batches passed to Python are bounded in size and that Spark's batch boundaries do not affect results."""

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairsift.llm.batches import (
    BATCH_BYTES,
    map_batches,
    estimate_row_sizes,
    iter_text_slices,
)

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BYTES = 100_000


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aé", max_size=300), max_size=20),
    st.lists(st.integers(0, 20), max_size=6),
)
def test_slices_are_bounded_and_independent_of_batch_boundaries(texts, boundaries):
    full_batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    batches = [
        full_batch[start:end] for start, end in pairwise([0, *sorted(boundaries), 20])
    ]
    slices = list(iter_text_slices(batches, 250))
    assert [chunk.to_pylist() for chunk in slices] == [
        chunk.to_pylist() for chunk in iter_text_slices([full_batch], 250)
    ]
    assert [text for chunk in slices for text in chunk["text"].to_pylist()] == texts
    assert all(
        len(chunk) and estimate_row_sizes(chunk["text"])[:-1].sum() < 250
        for chunk in slices
    )


@pytest.mark.parametrize("chosen", [None, 12_000_000])
def test_batch_size_uses_default_byte_limit_unless_session_overrides_it(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_BATCH_BYTES_CONF, str(chosen))
    docs_df = session.range(300, numPartitions=1).selectExpr(
        f"repeat(string(id % 10), {TEXT_BYTES}) AS text"
    )
    counts_df = map_batches(
        docs_df,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n BIGINT",
    )
    counts = [row.n for row in counts_df.collect()]
    assert sum(counts) == 300
    assert max(counts) == pytest.approx((chosen or BATCH_BYTES) / TEXT_BYTES, abs=1)
