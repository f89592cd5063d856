"""Tests that the similarity join returns exactly the same pairs as a brute-force comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from pairsift import Nearness, similarity_join, similarity_self_join
from pairsift.domain.titles import build_title_indexes
from pairsift.operators import rounds, similarity
from pairsift.operators.gram_tokens import GramTokens
from pairsift.operators.rounds import JoinRound, join_rounds
from pairsift.operators.signatures import (
    TOLERANCE_INTERVAL,
    MAX_BAG_SIZE,
    CombinationScheme,
    CoveringScheme,
    MinHashScheme,
    PrefixScheme,
)
from pairsift.operators.similarity import (
    attach_rows,
    candidate_pairs,
    near_pairs,
    signature_collisions,
)
from pairsift.operators.text_index import TextIndex
from pairsift.plans.title_reports import title_match_funnel
from pairsift.sources.tables import read_table, create_small_df
from tests.awkward_rows import THRESHOLD_PAIR, X_TITLES, Y_TITLES
from tests.support import (
    to_multiset,
    column,
    count_qgrams,
    add_random_typos,
    brute_force_similar_pairs,
    get_physical_plan,
    random_text,
    record_return_values,
    count_rows_per_partition,
    split_title_sides,
)


def make_text_variants(
    seed, count=60, alphabets=("ab", "abc😀 ", "abcdefghijklmnopqrstuvwxyz")
):
    """Return two lists of variants of the same short and long texts, with many pairs near any threshold."""
    rng = random.Random(seed)
    sides = [None, "", "a"], [None, "", "a"]
    for _ in range(count):
        alphabet = rng.choice(alphabets)
        text = random_text(rng, int(1.6 ** rng.uniform(1, 13)), alphabet)
        for side in sides:
            side += [
                add_random_typos(
                    rng, text, rng.randrange(2 + len(text) // 15), alphabet
                )
                for _ in range(2)
            ]
            side.append(text[: int(len(text) * rng.uniform(0.6, 1))])
    return sides


def texts(spark, values):
    return column(spark, values, "title STRING")


def pin_scheme(index):
    """Return the index with explicit signatures, so a join cannot switch to another scheme."""
    return index.with_signatures(index.signatures())


@pytest.mark.parametrize(
    "q, max_distance, depth",
    [
        (2, "0.15", 2),
        (2, "0.15", 4),
        (3, "0.3", 3),
        (1, "1/2", 2),
        (5, "0.15", 6),
        (2, "0.3", 9),
        (2, "0", 2),
    ],
)
def test_covering_scheme_matches_brute_force(spark, q, max_distance, depth):
    xs, ys = make_text_variants(seed=depth + q)
    scheme = CoveringScheme(Nearness(q, max_distance), depth)
    pairs_df = near_pairs(
        *(
            pin_scheme(TextIndex.of(texts(spark, side), "title", scheme))
            for side in (xs, ys)
        )
    )
    expected = brute_force_similar_pairs(xs, ys, q, Fraction(max_distance))
    assert len(expected) > 30
    assert to_multiset(pairs_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "q, max_distance, rated", [(5, "0.15", 100), (2, "0.4", 100), (3, "0", 0)]
)
def test_prefix_scheme_matches_brute_force(spark, q, max_distance, rated):
    xs, ys = make_text_variants(seed=q)
    scheme = PrefixScheme.fitted(
        Nearness(q, max_distance), [x for x in xs if x and len(x) >= q][:rated]
    )
    pairs_df = near_pairs(
        *(
            pin_scheme(TextIndex.of(texts(spark, side), "title", scheme))
            for side in (xs, ys)
        )
    )
    assert (
        to_multiset(pairs_df)
        == to_multiset(brute_force_similar_pairs(xs, ys, q, Fraction(max_distance)))
        != to_multiset([])
    )


@pytest.mark.parametrize(
    "q, max_distance, steps",
    [(5, "0.15", 1), (2, "0.4", 2), (1, "0.1", 5), (3, "0", 1)],
)
def test_stricter_prefix_scheme_preserves_rarities_and_matches_brute_force(
    spark, q, max_distance, steps
):
    xs, ys = make_text_variants(seed=q)
    scheme = base_scheme = PrefixScheme.fitted(
        Nearness(q, max_distance), [x for x in xs if x and len(x) >= q]
    )
    for _ in range(steps):
        scheme = scheme.stricter()
    assert (scheme.depth, scheme.rarities) == (1 + steps, base_scheme.rarities)
    pairs_df = near_pairs(
        *(
            pin_scheme(TextIndex.of(texts(spark, side), "title", scheme))
            for side in (xs, ys)
        )
    )
    assert (
        to_multiset(pairs_df)
        == to_multiset(brute_force_similar_pairs(xs, ys, q, Fraction(max_distance)))
        != to_multiset([])
    )


@pytest.mark.parametrize(
    "scheme",
    [
        PrefixScheme(Nearness(1)),
        PrefixScheme(Nearness(1), depth=3),
        CoveringScheme(Nearness(1), 2),
    ],
    ids=repr,
)
def test_capacity_covers_differences_plus_tolerance_for_all_size_pairs(scheme):
    signed = scheme.signer()(GramTokens.of(["a" * size for size in range(1, 1500)], 1))
    home_capacity = {
        text_idx + 1: capacity
        for text_idx, is_home, capacity in zip(*signed[:3])
        if is_home
    }
    max_capacity = {
        text_idx + 1: capacity for text_idx, _, capacity in zip(*signed[:3])
    }
    for large_size in home_capacity:
        for small_size in range(-(-17 * large_size // 20), large_size + 1):
            lower, upper = sorted([home_capacity[large_size], max_capacity[small_size]])
            assert (
                lower - upper // TOLERANCE_INTERVAL
                > 3 * (small_size + large_size) // 37
            )


@pytest.mark.parametrize("max_distance", ["0.01", "0.15", "0.3", "0.7"])
@pytest.mark.parametrize("depth", CoveringScheme.DEPTHS)
def test_levels_cover_all_sizes_with_sufficient_capacity(max_distance, depth):
    threshold = Fraction(max_distance)
    levels = CoveringScheme(Nearness(2, threshold), depth).levels()
    assert (levels[0].home_from, levels[-1].largest) == (1, MAX_BAG_SIZE)
    assert all(
        lower.largest + 1 == upper.home_from for lower, upper in pairwise(levels)
    )
    for level in levels:
        assert (
            2 * level.largest * threshold / (2 - threshold) < level.parts * level.bits
        )
        assert level.smallest - 1 < level.home_from * (1 - threshold)


@pytest.mark.parametrize(
    "q, max_distance, steps",
    [(2, "0.3", 0), (2, "0.25", 1), (1, "0.6", 2), (2, "0", 0)],
)
def test_combination_scheme_matches_brute_force(spark, q, max_distance, steps):
    xs, ys = make_text_variants(seed=q + steps, count=90)
    scheme = CombinationScheme.fitted(
        Nearness(q, max_distance), [x for x in xs if x and len(x) >= q][:100]
    )
    for _ in range(steps):
        scheme = scheme.stricter()
    pairs_df = near_pairs(
        *(
            pin_scheme(TextIndex.of(texts(spark, side), "title", scheme))
            for side in (xs, ys)
        )
    )
    assert (
        to_multiset(pairs_df)
        == to_multiset(brute_force_similar_pairs(xs, ys, q, Fraction(max_distance)))
        != to_multiset([])
    )


def test_large_inputs_need_few_signatures_per_text_at_loose_threshold(spark):
    titles_df = spark.range(60_000).selectExpr(
        "left(base64(unhex(md5(string(id)))), 22) AS t"
    )
    (join_round,) = join_rounds(
        *[TextIndex.fitted(titles_df, "t", Nearness(2, "0.3"))] * 2
    )
    assert join_round.left.signatures().count() < 45 * 60_000


def test_threshold_is_exact_and_join_is_symmetric(spark):
    pairs_df = similarity_join(
        texts(spark, Y_TITLES),
        "title",
        texts(spark, X_TITLES),
        "title",
        Nearness(2, 0.15),
    )
    actual = to_multiset(pairs_df.select("y", "x", "common", "union_size", "distance"))
    assert (*THRESHOLD_PAIR, 17, 20, 0.15) in actual
    assert actual == to_multiset(brute_force_similar_pairs(X_TITLES, Y_TITLES))


def test_self_join_respects_blocking_keys_and_shuffles_signatures_once(
    spark, monkeypatch
):
    monkeypatch.setattr(similarity, "LEAST_GRAMS_PER_TASK", 1000)
    xs, ys = make_text_variants(seed=1, count=30)
    rows = [
        (block, text)
        for block, side in ((1, xs), (2, ys), (None, xs))
        for text in side * 2
    ]
    pairs_df = similarity_self_join(
        create_small_df(spark, rows, "b INT, t STRING"),
        "t",
        block=["b"],
        rows=F.count("*"),
    )
    expected = [
        (block, x, y, 2 * (side.count(x) + side.count(y)))
        for block, side in ((1, xs), (2, ys))
        for x, y, *_ in brute_force_similar_pairs(side, side)
        if x < y
    ]
    normalized_df = pairs_df.selectExpr(
        "b", "least(x, y)", "greatest(x, y)", "x_rows + y_rows"
    )
    assert to_multiset(normalized_df) == to_multiset(expected)

    index = TextIndex.fitted(
        create_small_df(spark, rows, "b INT, t STRING"), "t", Nearness(), ["b"]
    )
    collisions_df = signature_collisions(index, index)
    collisions_df.collect()
    assert any(
        "ReusedExchange" in line and "signature" in line
        for line in get_physical_plan(collisions_df).splitlines()
    )


def test_splitting_skewed_signatures_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(rounds, "CHUNK_ROWS", 100)
    recorded_rounds = record_return_values(monkeypatch, similarity, "join_rounds")
    rng = random.Random(2)
    xs, ys = (
        [
            f"List_of_lighthouses_in_{random_text(rng, 4, 'abcdefgh')}"
            for _ in range(400)
        ]
        for _ in range(2)
    )
    pairs_df = near_pairs(
        *(
            pin_scheme(TextIndex.fitted(texts(spark, side), "title", Nearness()))
            for side in (xs, ys)
        )
    )
    assert recorded_rounds[0][-1].plan.chunks
    assert to_multiset(pairs_df) == to_multiset(brute_force_similar_pairs(xs, ys))


@pytest.mark.parametrize("chunk_rows", [5000, 2])
def test_signature_join_partition_count_scales_with_signature_count(
    spark, monkeypatch, chunk_rows
):
    monkeypatch.setattr(rounds, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(rounds, "SIGNATURES_PER_TASK", 500)
    monkeypatch.setattr(rounds, "MOST_UNSORTED_RECEIVERS", 8)
    monkeypatch.setattr(similarity, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(10)
    xs = [random_text(rng, 20) for _ in range(200)]
    ys = [add_random_typos(rng, x, 1) for x in xs]
    indexes = [
        TextIndex.of(
            texts(spark, side), "title", CoveringScheme(Nearness(2, "0.25"), 2)
        )
        for side in (xs, ys)
    ]
    assert len(count_rows_per_partition(signature_collisions(*indexes))) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert to_multiset(near_pairs(*indexes)) == to_multiset(
        brute_force_similar_pairs(xs, ys, 2, Fraction("0.25"))
    )


@pytest.fixture
def as_long_lists(monkeypatch):
    """Force the large-input join strategy on small inputs: combination scheme, many tasks, no broadcast."""
    monkeypatch.setattr(rounds, "LEAST_COMBINED_TEXTS", 100)
    monkeypatch.setattr(rounds, "SIGNATURES_PER_TASK", 500)
    monkeypatch.setattr(similarity, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("block", [(), ("b",)])
def test_each_pair_collides_in_few_partitions_at_high_parallelism(
    spark, as_long_lists, block
):
    rng = random.Random(13)
    nearness = Nearness(3, "0.3")
    xs = [random_text(rng, 24) for _ in range(400)]
    ys = [f"{x}s" for x in xs]
    input_dfs = (texts(spark, side).withColumn("b", F.lit(1)) for side in (xs, ys))
    indexes = [TextIndex.fitted(df, "title", nearness, block) for df in input_dfs]
    collisions_df = signature_collisions(*indexes).selectExpr(
        "x_handle", "y_handle", "spark_partition_id() AS task"
    )
    assert get_physical_plan(collisions_df).count("Exchange") == 2
    distinct_collisions = set(collisions_df.collect())
    assert len({row.task for row in distinct_collisions}) > 40
    assert len(distinct_collisions) < 10 * len(xs)
    assert to_multiset(near_pairs(*indexes).drop(*block)) == to_multiset(
        brute_force_similar_pairs(xs, ys, 3, Fraction("0.3"))
    )


@pytest.mark.parametrize(
    "chunk_rows, planned", [(5000, "ReusedExchange"), (2, "_tile")]
)
def test_bundled_join_and_self_join_match_brute_force(
    spark, as_long_lists, monkeypatch, chunk_rows, planned
):
    monkeypatch.setattr(rounds, "CHUNK_ROWS", chunk_rows)
    monkeypatch.setattr(rounds, "SIGNATURES_PER_TASK", 4000)
    xs, ys = make_text_variants(seed=14, count=40)
    scheme = CombinationScheme.fitted(
        Nearness(3, "0.3"), [x for x in xs if x and len(x) >= 3]
    )
    left, right = (
        TextIndex.of(texts(spark, side), "title", scheme) for side in (xs, ys)
    )
    assert to_multiset(near_pairs(left, right)) == to_multiset(
        brute_force_similar_pairs(xs, ys, 3, Fraction("0.3"))
    )
    expected_self_pairs = [
        (x, y)
        for x, y, *_ in brute_force_similar_pairs(xs, xs, 3, Fraction("0.3"))
        if x < y
    ]
    assert to_multiset(
        near_pairs(left).selectExpr("least(x, y)", "greatest(x, y)")
    ) == to_multiset(expected_self_pairs)

    collisions_df = signature_collisions(left, left)
    collisions_df.collect()
    assert any(
        planned in line and "_task" in line
        for line in get_physical_plan(collisions_df).splitlines()
    )


def test_skewed_bundles_are_spread_across_tasks(spark, as_long_lists):
    rng = random.Random(15)
    index = TextIndex.fitted(
        texts(spark, [random_text(rng, 12) for _ in range(2000)]),
        "title",
        Nearness(1, "0.3"),
    )
    join_round = JoinRound.surveyed(*[index.under(index.combination_scheme())] * 2)
    signatures_df = join_round.left.signatures()
    max_per_signature, max_per_route, max_per_bundle = (
        signatures_df.groupBy(key).count().agg(F.max("count")).first()[0]
        for key in (
            "signature",
            join_round.route(),
            F.shiftright("signature", rounds.BUNDLE_BITS),
        )
    )
    assert (
        max_per_route
        <= max(
            max_per_signature, rounds.SIGNATURES_PER_TASK / rounds.MIN_BUNDLES_PER_TASK
        )
        < max_per_bundle / 5
    )


def test_attach_rows_returns_all_pairs_for_skewed_text(spark):
    x_df = spark.range(30_000).selectExpr(
        "if(id < 20000, 'common', string(id)) AS x", "id AS a"
    )
    y_df = spark.range(4).selectExpr("if(id < 3, 'commons', 'rare') AS y", "id AS b")
    pairs_df = create_small_df(
        spark, [("common", "commons"), ("29999", "rare")], "x STRING, y STRING"
    )
    joined_df = attach_rows(pairs_df, x_df, y_df)
    assert joined_df.selectExpr("count(*)", "count(DISTINCT a, b)").first() == (
        60_001,
        60_001,
    )
    assert "_tile" in get_physical_plan(joined_df)


def test_small_side_is_detected_and_broadcast(spark):
    xs, ys = make_text_variants(seed=3, count=200)
    small_side = sorted(filter(None, xs), key=len)[200:230]
    indexes = [
        TextIndex.of(texts(spark, side), "title", CoveringScheme(Nearness()))
        for side in (small_side, ys)
    ]
    assert "SortMergeJoin" not in get_physical_plan(signature_collisions(*indexes))
    assert to_multiset(near_pairs(*indexes)) == to_multiset(
        brute_force_similar_pairs(small_side, ys)
    )


def test_small_side_over_broadcast_limit_prefilters_large_side(spark, monkeypatch):
    monkeypatch.setattr(similarity, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(8)
    large_side = [random_text(rng, 30) for _ in range(2000)]
    small_side = [add_random_typos(rng, text, 1) for text in large_side[:20]]
    large_index, small_index = (
        TextIndex.of(texts(spark, side), "title", CoveringScheme(Nearness()))
        for side in (large_side, small_side)
    )
    _, filtered_df = similarity._prepare_join_sides(
        JoinRound.surveyed(small_index, large_index), small_index, large_index
    )
    assert filtered_df.count() < 0.03 * large_index.signatures().count()
    assert to_multiset(near_pairs(large_index, small_index)) == to_multiset(
        brute_force_similar_pairs(large_side, small_side)
    )


def test_unrelated_texts_rarely_become_candidates(spark):
    rng = random.Random(4)
    short_texts = [
        random_text(rng, rng.randrange(15, 30), "aeinorst_") for _ in range(4000)
    ]
    long_texts = [random_text(rng, 2000, "aeinorst_") for _ in range(100)]
    for values, q in (short_texts, 2), (long_texts, 4):
        assert (
            candidate_pairs(
                TextIndex.fitted(texts(spark, values), "title", Nearness(q))
            ).count()
            < 10
        )


def test_scheme_depth_increases_with_input_size():
    sizes = [0, 10**4, 10**8, 10**12]
    depths = [CoveringScheme.fitted(Nearness(), size).depth for size in sizes]
    assert depths == sorted(depths) and depths[0] < depths[-1]


@pytest.mark.parametrize(
    "nearness", [Nearness(2, "0.25"), Nearness(2, "0.3"), Nearness(3, "0.3")], ids=str
)
def test_signature_join_scales_near_linearly_at_loose_thresholds(
    spark, data_root, nearness
):
    small_count, large_count = (
        signature_collisions(
            *build_title_indexes(
                read_table(spark, str(data_root / size), "title_lines"), nearness
            )
        ).count()
        for size in ("sf0.01", "sf0.1")
    )
    assert large_count <= 20 * small_count


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_long_texts_join_in_one_round_with_few_signatures_and_fewer_collisions(
    spark, data_root, size
):
    index = TextIndex.fitted(
        read_table(spark, str(data_root / size), "documents"), "text", Nearness(5)
    )
    (join_round,) = join_rounds(*[index.by_rarest_parts()] * 2)
    assert isinstance(join_round.left.scheme, PrefixScheme)
    signature_count = join_round.left.signatures().count()
    assert (
        6 * signature_collisions(join_round.left, join_round.left).count()
        < signature_count
        < 0.27 * index.extent.characters
    )


def test_signature_join_prunes_most_unrelated_long_texts_with_shared_vocabulary(spark):
    rng = random.Random(11)
    words = [random_text(rng, rng.randrange(2, 7), "aeinorst") for _ in range(400)]
    documents = [" ".join(rng.choices(words, k=150)) for _ in range(4000)]
    index = pin_scheme(
        TextIndex.fitted(
            texts(spark, documents), "title", Nearness(5)
        ).by_rarest_parts()
    )
    (unpruned_count,) = (
        index.signatures()
        .groupBy("signature")
        .count()
        .selectExpr("sum(count * (count - 1) div 2)")
        .first()
    )
    assert (
        unpruned_count > 5000
        and signature_collisions(index, index).count() < unpruned_count / 50
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 5])
def test_prefix_scheme_threshold_pairs_share_enough_signatures_within_sketch_tolerance(
    depth,
):
    rng = random.Random(depth)
    scheme = PrefixScheme(Nearness(1), depth=depth)
    sign_bags = scheme.signer()
    for num_diffs in [*range(1, 60)] * 5:
        chars = "".join(
            map(chr, rng.sample(range(0x4E00, 0x9000), -(-20 * num_diffs // 3)))
        )
        num_x_only = rng.randrange(num_diffs + 1)
        signed = sign_bags(
            GramTokens.of(
                [chars[: len(chars) - num_diffs + num_x_only], chars[num_x_only:]], 1
            )
        )
        x, y = signatures_by_text = {}, {}
        for text_idx, capacity, signature, sketch in zip(
            signed.text.repeat(signed.counts),
            signed.capacity.repeat(signed.counts),
            signed.signatures,
            signed.sketches,
        ):
            signatures_by_text[text_idx][signature] = int(sketch), capacity
        matching_keys = [
            key
            for key in x.keys() & y.keys()
            if (x[key][0] ^ y[key][0]).bit_count() <= scheme.sketch_tolerance
        ]
        assert (
            matching_keys
            and len(matching_keys)
            >= min(min(x[key][1], y[key][1]) for key in matching_keys) - num_diffs
        )


def test_combination_join_prunes_most_unrelated_long_titles(spark):
    rng = random.Random(16)
    words = [random_text(rng, rng.randrange(3, 9), "aeinorstklmu") for _ in range(3000)]
    titles = ["_".join(rng.choices(words, k=150)) for _ in range(200)]
    index = pin_scheme(
        TextIndex.of(
            texts(spark, titles),
            "title",
            CombinationScheme.fitted(Nearness(3, "0.3"), titles),
        )
    )
    signature_counts_df = (
        index.signatures()
        .groupBy("signature")
        .agg(F.count_if("home").alias("homes"), F.count("*").alias("n"))
    )
    (unpruned_count,) = signature_counts_df.selectExpr(
        "sum(homes * (homes - 1) div 2 + homes * (n - homes))"
    ).first()
    assert unpruned_count > 5000
    assert (
        signature_collisions(index, index).filter("x_home OR y_home").count()
        < unpruned_count / 10
    )


@pytest.mark.parametrize("depth", CombinationScheme.DEPTHS)
def test_combination_scheme_long_threshold_pairs_share_enough_signatures_within_sketch_tolerance(
    depth,
):
    rng = random.Random(depth)
    scheme = CombinationScheme(Nearness(1, "0.3"), bytes(range(256)), depth)
    sign_bags = scheme.signer()
    tolerance = scheme.sketch_tolerance
    for num_diffs in [*range(25, 120)] * 3:
        chars = "".join(
            map(chr, rng.sample(range(0x4E00, 0x9000), -(-10 * num_diffs // 3)))
        )
        num_x_only = rng.randrange(num_diffs + 1)
        signed = sign_bags(
            GramTokens.of(
                [chars[: len(chars) - num_diffs + num_x_only], chars[num_x_only:]], 1
            )
        )
        x, y = signatures_by_text = {}, {}
        arrays = (
            signed.text,
            signed.sketches.view("uint64"),
            signed.capacity,
            signed.home,
        )
        for signature, text_idx, *metadata in zip(
            signed.signatures,
            *(array.repeat(signed.counts).tolist() for array in arrays),
        ):
            signatures_by_text[text_idx][signature] = metadata
        home_keys = [key for key in x.keys() & y.keys() if x[key][2] or y[key][2]]
        matching_keys = [
            key for key in home_keys if (x[key][0] ^ y[key][0]).bit_count() <= tolerance
        ]
        assert (
            matching_keys
            and len(matching_keys)
            >= min(min(x[key][1], y[key][1]) for key in matching_keys) - num_diffs
        )


def test_join_without_skew_samples_only_once(spark, data_root, monkeypatch):
    sampled_rounds = record_return_values(monkeypatch, JoinRound, "surveyed")
    signature_collisions(
        *build_title_indexes(
            read_table(spark, str(data_root / "sf0.1"), "title_lines"),
            Nearness(3, "0.3"),
        )
    )
    assert len(sampled_rounds) == 1


def test_hot_title_candidates_are_spread_across_partitions(spark, shuffled_joins):
    hot_title = random_text(random.Random(5), 80)
    variants_df = spark.range(10_000, 50_000).selectExpr(
        f"'{hot_title}' || id AS title"
    )
    indexes = (
        TextIndex.of(df, "title", CoveringScheme(Nearness(), 2))
        for df in (texts(spark, [hot_title]), variants_df)
    )
    candidates_df = candidate_pairs(*indexes)
    partition_sizes = count_rows_per_partition(candidates_df)
    assert (
        "_tile" in get_physical_plan(candidates_df)
        and sum(partition_sizes) == 40_000
        and max(partition_sizes) < 20_000
    )


def test_cluster_of_long_texts_among_short_texts_is_verified_in_tiles(
    spark, monkeypatch
):
    rng = random.Random(12)
    tiled_dfs = record_return_values(monkeypatch, similarity, "distances_in_tiles")
    long_text = random_text(rng, 700)
    short_texts = [random_text(rng, 30) for _ in range(2000)]
    x_df, y_df = (
        texts(
            spark,
            [add_random_typos(rng, text, 1) for text in short_texts + [long_text] * 40],
        )
        for _ in range(2)
    )
    untiled_pairs = to_multiset(
        similarity_join(x_df, "title", y_df, "title", Nearness(2, "0.25"))
    )
    assert not tiled_dfs and len(untiled_pairs) > len(short_texts)

    monkeypatch.setattr(similarity, "LEAST_GRAMS_TILED_APART", 100_000)
    assert (
        to_multiset(similarity_join(x_df, "title", y_df, "title", Nearness(2, "0.25")))
        == untiled_pairs
    )
    assert 400 < tiled_dfs[0].count() <= 40 * 40


def test_common_prefix_increases_scheme_depth(spark):
    def get_final_depth(prefix):
        suffix_expr = "left(base64(unhex(md5(string(id)))), 10)"
        index = TextIndex.fitted(
            spark.range(60_000).selectExpr(f"'{prefix}' || {suffix_expr} AS t"),
            "t",
            Nearness(),
        )
        return join_rounds(index, index)[-1].left.scheme.depth

    assert (
        get_final_depth("")
        == CoveringScheme.DEPTHS[0]
        < get_final_depth("List_of_minor_planets_named_")
    )


def test_recomputes_signatures_only_for_skewed_texts_without_losing_pairs(
    spark, monkeypatch
):
    rng = random.Random(9)
    recorded_rounds = record_return_values(monkeypatch, similarity, "join_rounds")
    templated_titles = [
        f"List_of_minor_planets_named_{random_text(rng, 10)}" for _ in range(4000)
    ]
    xs = templated_titles + [random_text(rng, 36) for _ in range(9000)]
    input_dfs = [
        texts(spark, side).selectExpr("title", "1 AS b")
        for side in (xs, [add_random_typos(rng, x, 2) for x in xs])
    ]
    left, right = (TextIndex.fitted(df, "title", Nearness(), ["b"]) for df in input_dfs)
    actual = to_multiset(near_pairs(left, right))
    first_round, *_, last_round = recorded_rounds[0]
    assert (
        first_round.skips_crowds
        and first_round.left.scheme == left.scheme
        and last_round.left.scheme.depth > left.scheme.depth
    )
    assert last_round.left.extent.texts <= len(templated_titles) + 300
    assert (
        actual == to_multiset(near_pairs(pin_scheme(left), pin_scheme(right)))
        and len(actual) > len(xs) / 3
    )


def test_match_funnel_counts_each_step(spark, tables, table_rows):
    xs, ys = split_title_sides(table_rows["title_lines"])
    expected_pairs = brute_force_similar_pairs(xs, ys)
    x_gram_counts, y_gram_counts = (
        Counter(gram for text in side for gram in count_qgrams(text))
        for side in (xs, ys)
    )
    step_counts = dict(title_match_funnel(spark, tables).collect())
    assert step_counts["all_pairs"] == len(xs) * len(ys)
    assert step_counts["shared_grams"] == sum(
        count * y_gram_counts[gram] for gram, count in x_gram_counts.items()
    )
    assert (
        step_counts["shared_grams"] / 10
        > step_counts["shared_signatures"]
        >= step_counts["candidates"]
        >= len(expected_pairs)
    )
    assert step_counts["matches"] == sum(
        distance > 0 for *_, distance in expected_pairs
    )


def test_minhash_produces_fewer_signatures_and_collisions(spark, data_root):
    lines_df = read_table(spark, str(data_root / "sf0.1"), "title_lines")
    exact_indexes = build_title_indexes(lines_df)
    minhash_indexes = build_title_indexes(lines_df, scheme=MinHashScheme())
    assert (
        minhash_indexes[0].signatures().count() < exact_indexes[0].signatures().count()
    )
    assert (
        signature_collisions(*minhash_indexes).count()
        < signature_collisions(*exact_indexes).count()
    )


@pytest.mark.parametrize("q, max_distance", [(0, 0.1), (2, 1), (2, -0.1)])
def test_nearness_rejects_invalid_parameters(q, max_distance):
    with pytest.raises(ValueError):
        Nearness(q, max_distance)
