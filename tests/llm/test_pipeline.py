"""Each stage of the pipeline catches what was planted for it, and nothing else. The insult is made up for the test."""

import random

import pytest

import corpus_pipeline
from pairsift.sources.tables import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    random_words,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def write_corpus(spark, directory, docs, labels, benchmark_items):
    docs.write.parquet(f"{directory}/documents.parquet")
    create_small_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{directory}/labels.parquet"
    )
    create_small_df(
        spark, benchmark_items, "item_id BIGINT, text STRING"
    ).write.parquet(f"{directory}/benchmark.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return the input rows followed by each stage's output rows."""
    rng = random.Random(1)
    vocabulary = random_words(rng, 300).split()
    passage = random_words(rng, 60)
    benchmark_item = random_words(rng, 30)
    clean_texts = [" ".join(rng.choices(vocabulary, k=150)) for _ in range(400)]
    rows = [
        (doc_id, text + " zork" * (doc_id % 10 == 0), "en", f"s{doc_id % 4}")
        for doc_id, text in enumerate(clean_texts)
    ]
    rows += [
        (1001, clean_texts[1]),
        (1002, replace_random_words(rng, clean_texts[2], 1)),
        rows[3],
        (1004, clean_texts[4][:300]),
    ]
    rows += [
        (1005, f"{random_words(rng, 90)}<{passage}"),
        (1006, f"{passage}>own words"),
        (1007, f"{random_words(rng, 30_000)} {benchmark_item}"),
    ]
    rows += [(1008, None, None, None), (1009, ""), (None, "nameless")]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        "score",
        "kept",
        "n_removed",
        "others",
        "was_null",
        "copies",
    )
    docs = docs.selectExpr("*", "'mine' AS epoch")
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        docs,
        labels,
        [(1, benchmark_item), (2, None)],
    )

    stage_rows = [docs.collect()]
    original_write_table = corpus_pipeline.write_table

    def spy_write_table(df, path):
        written_df = original_write_table(df, path)
        stage_rows.append(written_df.collect())
        return written_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "write_table", spy_write_table)
        assert to_multiset(corpus_pipeline.run(spark, corpus_dir)) == to_multiset(
            stage_rows[-1]
        )
    return stage_rows


@pytest.mark.parametrize(
    "stage, dropped", [(1, range(0, 400, 10)), (2, [3, 1001, 1002, 1009]), (4, [1007])]
)
def test_filter_stage_drops_only_injected_rows(results, stage, dropped):
    before = to_multiset(results[stage - 1])
    after = to_multiset(results[stage])
    assert after <= before and sorted(
        row[0] for row in (before - after).elements()
    ) == list(dropped)


def test_removes_repeated_spans_and_recomputes_text_length(results):
    before = to_multiset(results[2])
    after = to_multiset(results[3])
    assert sorted(row[0] for row in before - after) == [1004, 1006]
    assert [row[:5] for row in after - before] == [
        (1006, ">own words", "en", "web", 10)
    ]


def test_mix_stage_upsamples_and_downsamples_remaining_rows(results):
    assert {row[:-1] for row in results[5]} < {row[:-1] for row in results[4]}
    assert {row.epoch for row in results[5]} >= {1, 2}


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, create_documents_df(spark, []), [], [])
        ).collect()
        == []
    )
