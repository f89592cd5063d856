"""Test column functions against plain Python reference implementations."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from pairsift.functions.grams import (
    bag_key,
    bag_size,
    count_common_ngrams,
    get_differing_ngrams,
    gram_counts,
    grams,
)
from pairsift.operators.gram_tokens import GramTokens, intersection_sizes
from pairsift.functions.text import (
    folded,
    format_key_value_line,
    parse_strict_integer,
    trimmed,
)
from pairsift.sources.tables import create_small_df
from tests.support import column, count_qgrams

TEXTS = [
    "",
    "a",
    "aaa",
    "abab",
    "a b\n\tc",
    "😀😀😁x😀",
    "e\u0301é",
    r"\1$0.*",
    "1111111111111",
    "xy" * 30_000,
]


@pytest.mark.parametrize("q", [1, 2, 5])
def test_ngrams_are_sliding_windows_over_code_points(spark, q):
    ngram_cols = (
        function("text", q) for function in (grams, gram_counts, bag_size, bag_key)
    )
    for text, ngrams, counts, size, key in (
        column(spark, TEXTS, "text STRING").select("*", *ngram_cols).collect()
    ):
        expected = [text[start : start + q] for start in range(len(text) - q + 1)]
        assert ngrams == expected
        assert sorted(counts) == sorted(count_qgrams(text, q).items())
        assert size == len(expected)
        assert key == "".join(sorted(expected))


@pytest.mark.parametrize("q", [1, 2, 5, 12])
def test_batch_token_overlap_matches_ngram_overlap(q):
    texts = [
        text
        for text in [*TEXTS, "xy" * 7, "😀😁x😀" * 4, "x😀😀😁" * 5]
        if len(text) >= q
    ]
    tokens, starts, sizes = GramTokens.of(texts, q)
    token_sets = [
        set(tokens[start : start + size]) for start, size in zip(starts, sizes)
    ]
    expected = [
        (x & y).total()
        for x, y in product([count_qgrams(text, q) for text in texts], repeat=2)
    ]
    assert [len(x & y) for x, y in product(token_sets, token_sets)] == expected
    assert intersection_sizes(*zip(*product(texts, texts)), q).tolist() == expected


@pytest.mark.parametrize("q", [1, 2, 3])
def test_count_common_ngrams_on_all_short_texts(spark, q):
    texts = [
        None,
        *(
            "".join(letters)
            for length in range(7)
            for letters in product("a😀", repeat=length)
        ),
    ]
    pairs_df = create_small_df(spark, list(product(texts, texts)), "x STRING, y STRING")
    for x, y, common_count in pairs_df.select(
        "x", "y", count_common_ngrams("x", "y", q)
    ).collect():
        assert (
            common_count
            == (count_qgrams(x or "", q) & count_qgrams(y or "", q)).total()
        ), (x, y)


def test_get_differing_ngrams_compares_counts(spark):
    pair_df = create_small_df(spark, [("aaabc", "aabcd")], "x STRING, y STRING")
    assert sorted(pair_df.select(get_differing_ngrams("x", "y", 2)).first()[0]) == [
        "aa",
        "cd",
    ]


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            trimmed,
            {
                "\x00\t a b \x1f": "a b",
                "\xa0a\u2003": "\xa0a\u2003",
                " \n": "",
                "é ": "é",
                None: None,
            },
        ),
        (folded, {"ΟΔΟΣ ς": "οδοσ_σ", "A - _b": "a_b", "É\tx": "é\tx", "İ": "i\u0307"}),
        (
            lambda field: parse_strict_integer(field, "int"),
            {"+007": 7, "-0": 0, "0" * 30 + "1": 1, "-2147483648": -(2**31)}
            | dict.fromkeys(
                ["2147483648", " 1", "1\n", "1.0", "1e1", "", "-", "+-1", "٣"]
            ),
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert (
        dict(
            column(spark, cases, "text STRING")
            .select("text", function(F.col("text")))
            .collect()
        )
        == cases
    )


def test_format_key_value_line_leaves_null_fields_empty(spark):
    df = create_small_df(
        spark, [(-7, None, 'a,"b', None)], "id BIGINT, mark INT, name STRING, year INT"
    )
    assert (
        df.select(format_key_value_line("id", "mark", "name", "year")).first()[0]
        == '-7\t,a,"b,'
    )
