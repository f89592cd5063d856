"""Index for one side of a similarity join: its distinct texts, size statistics and signatures."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsift.functions.columns import Condition, to_condition
from pairsift.operators.distance import Nearness
from pairsift.operators.signatures import (
    CombinationScheme,
    CoveringScheme,
    PrefixScheme,
    SignatureScheme,
    compute_signatures,
)
from pairsift.sources.scratch import materialize_with_metrics

# Approximate sample size and maximum characters per text for estimating q-gram frequencies.
RATED_TEXTS, RATED_CHARACTERS = 400, 20_000
RATED_SHORT_TEXTS = 20_000
RATED_SHORT_CHARACTERS = 100


class TextSizeBounds(NamedTuple):
    """Upper bounds on a side's text count, total length and maximum length."""

    texts: int
    characters: int
    longest: int

    @staticmethod
    def aggregate(text: str = "text") -> Column:
        """Return an aggregate that computes these statistics over the non-null values of a SQL text expression."""
        total_length, max_length = (
            f"zeroifnull({agg_func}(length({text})))" for agg_func in ("sum", "max")
        )
        return F.expr(
            f"struct(count({text}) AS texts, {total_length} AS characters, {max_length} AS longest)"
        )

    def plus(self, other: TextSizeBounds) -> TextSizeBounds:
        """Return the bounds for the union of both sets of texts."""
        max_length = max(self.longest, other.longest)
        return TextSizeBounds(
            self.texts + other.texts, self.characters + other.characters, max_length
        )


@dataclass(frozen=True)
class TextIndex:
    """One row (*block, text, ...) per distinct text, in a table that is cheap to rescan.

    Additional columns of `texts` are included in the join output, prefixed with `x_` or `y_`.
    """

    scheme: SignatureScheme
    texts: DataFrame
    extent: TextSizeBounds
    block: tuple[str, ...] = ()
    known_signatures: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        text: str,
        scheme: SignatureScheme,
        block: Sequence[str] = (),
        **aggregations: Column,
    ) -> TextIndex:
        """Index the distinct texts of a column, computing the named aggregates over each text's rows."""
        distinct_df = _deduplicate_texts(df, text, scheme.nearness, block, aggregations)
        texts_df, metrics = materialize_with_metrics(
            distinct_df, extent=TextSizeBounds.aggregate()
        )
        return cls(scheme, texts_df, TextSizeBounds(*metrics["extent"]), tuple(block))

    @classmethod
    def fitted(
        cls,
        df: DataFrame,
        text: str,
        config: Nearness,
        block: Sequence[str] = (),
        **aggregations: Column,
    ) -> TextIndex:
        """Like `of`, using a covering scheme tuned to the number of texts."""
        index = cls.of(df, text, CoveringScheme(config), block, **aggregations)
        return index.under(choose_initial_scheme(index, index))

    @property
    def block_types(self) -> list[tuple[str, str]]:
        """The names and types of the blocking columns."""
        dtypes = dict(self.texts.dtypes)
        return [(name, dtypes[name]) for name in self.block]

    def signatures(self) -> DataFrame:
        """Return the `compute_signatures` rows keyed by (*block, handle), reusing precomputed ones if available."""
        if self.known_signatures is not None:
            return self.known_signatures
        return compute_signatures(
            self.texts.withColumn("handle", F.xxhash64("text")),
            [*self.block, "handle"],
            self.scheme,
        )

    def keyed_signatures(self) -> DataFrame:
        """Return signatures with the blocking key hashed into `signature` and `handle`, giving one narrow join key.

        Signatures in the same block that share their leading bits still do afterwards, so bundles are preserved.
        """
        if not self.block:
            return self.signatures()
        signature = F.col("signature").bitwiseXOR(F.xxhash64(*self.block))
        handle = F.xxhash64("handle", *self.block)
        return (
            self.signatures()
            .withColumns({"signature": signature, "handle": handle})
            .drop(*self.block)
        )

    def sample(
        self, fraction: float, seed: int, exclude_fraction: float = 0.0
    ) -> TextIndex:
        """Sample about `fraction` of the texts, omitting those in the smaller `exclude_fraction` sample.

        Sampling is hash-based, so it does not depend on row order or partitioning.
        """

        def is_sampled(handle: Column) -> Column:
            bucket = F.pmod(F.xxhash64(handle, F.lit(seed)), F.lit(2**40))
            return (bucket >= exclude_fraction * 2**40) & (bucket < fraction * 2**40)

        signatures_df = (
            None
            if self.known_signatures is None
            else self.known_signatures.filter(is_sampled(F.col("handle")))
        )
        return replace(
            self,
            texts=self.texts.filter(is_sampled(F.xxhash64("text"))),
            known_signatures=signatures_df,
        )

    def by_rarest_parts(self) -> TextIndex:
        """Return a copy using a `PrefixScheme` fitted to the texts' q-gram frequencies. Intended for long texts."""
        return self.under(
            PrefixScheme.fitted(
                self.scheme.nearness, self._rated(RATED_TEXTS, RATED_CHARACTERS)
            )
        )

    def combination_scheme(self) -> CombinationScheme:
        """Return a `CombinationScheme` fitted to the texts' q-gram frequencies."""
        return CombinationScheme.fitted(
            self.scheme.nearness, self._rated(RATED_SHORT_TEXTS, RATED_SHORT_CHARACTERS)
        )

    def with_signatures(self, signatures_df: DataFrame) -> TextIndex:
        """Return a copy that uses the given precomputed signatures."""
        return replace(self, known_signatures=signatures_df)

    def under(self, scheme: SignatureScheme) -> TextIndex:
        """Return a copy that uses another signature scheme, discarding any precomputed signatures."""
        return replace(self, scheme=scheme, known_signatures=None)

    def only(self, column: str, value: object) -> TextIndex:
        """Filter the index to one value of a blocking column and drop that column."""
        filtered_index = self.map_tables(
            lambda df: df.filter(F.col(column) == value).drop(column)
        )
        return replace(
            filtered_index, block=tuple(name for name in self.block if name != column)
        )

    def map_tables(self, transform: Callable[[DataFrame], DataFrame]) -> TextIndex:
        """Apply the same filter or relabeling to the texts and any precomputed signatures."""
        signatures_df = (
            None if self.known_signatures is None else transform(self.known_signatures)
        )
        return replace(
            self, texts=transform(self.texts), known_signatures=signatures_df
        )

    def _rated(self, sample_size: int, max_chars: int) -> list[str]:
        sample_df = self.sample(sample_size / max(1, self.extent.texts), seed=0).texts
        truncated_df = sample_df.select(
            F.make_valid_utf8(F.substring("text", 1, max_chars)).alias("text")
        )
        return [
            text.ljust(self.scheme.nearness.q)
            for (text,) in truncated_df.orderBy("text").take(2 * sample_size)
        ]


def text_handle(block: Sequence[str]) -> Column:
    """Return the `handle` hash that represents a row (*block, text) in `keyed_signatures`."""
    return (
        F.xxhash64(F.xxhash64("text"), *block) if block else F.xxhash64("text")
    ).alias("handle")


def build_side_indexes(
    df: DataFrame,
    text: str,
    is_left: Condition,
    config: Nearness,
    *,
    block: Sequence[str] = (),
    scheme: SignatureScheme | None = None,
) -> tuple[TextIndex, TextIndex]:
    """Index the left and right rows of `df` in one pass, by default with an exact scheme tuned to their sizes."""
    if scheme and scheme.nearness != config:
        raise ValueError(f"the scheme is made for {scheme.nearness}, not for {config}")
    tagged_df = df.withColumn("_left", to_condition(is_left))
    side_predicates = {"left": "_left", "right": "NOT _left"}
    texts_df, metrics = materialize_with_metrics(
        _deduplicate_texts(tagged_df, text, config, [*block, "_left"], {}),
        **{
            side: TextSizeBounds.aggregate(f"if({predicate}, text, NULL)")
            for side, predicate in side_predicates.items()
        },
    )
    placeholder_scheme = CoveringScheme(config)
    left, right = (
        TextIndex(
            placeholder_scheme,
            texts_df.filter(predicate).drop("_left"),
            TextSizeBounds(*metrics[side]),
            tuple(block),
        )
        for side, predicate in side_predicates.items()
    )
    selected_scheme = scheme or choose_initial_scheme(left, right)
    return left.under(selected_scheme), right.under(selected_scheme)


def choose_initial_scheme(left: TextIndex, right: TextIndex) -> CoveringScheme:
    """Choose the exact scheme for the first join round from the index sizes, without scanning the data."""
    return CoveringScheme.fitted(
        left.scheme.nearness, min(left.extent.texts, right.extent.texts)
    )


def _deduplicate_texts(
    df: DataFrame,
    text: str,
    config: Nearness,
    block: Sequence[str],
    aggregations: dict[str, Column],
) -> DataFrame:
    valid_df = df.dropna(subset=[*block, text]).filter(F.length(text) >= config.q)
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    grouped_df = valid_df.groupBy(*block, F.col(text).alias("text")).agg(
        F.count("*"), *agg_exprs
    )
    return grouped_df.select(*block, "text", *aggregations)
