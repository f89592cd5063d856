"""Fixed-size, Bloom-style membership filters for integer keys.

A key sets bit `key mod p` of a shared bit array for every prime p in a list, and passes the filter
if all of its bits are set. False positives are possible; false negatives are not. The array is a
table of (word, bits) with 32 bits per word, built with a bitwise OR aggregate. Its size depends only
on the largest prime, which is validated against a limit, so it can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.sources import files
from pairsift.sources.publish import publishing, read_published, require_complete_output

Primes = Sequence[int]

# The standard prime lists, from the smallest filter to the largest.
TINY_PRIMES = (443, 1373, 1453, 1789)
SMALL_PRIMES = (4787, 7919)
MEDIUM_PRIMES = (77783, 104729)
LARGE_PRIMES = (
    7561009,
    3123823,
    2414417,
    1299811,
    1174319,
    1087241,
    954067,
    915527,
    778993,
    697019,
    670763,
    506281,
    579757,
)
PRIME_LISTS = {
    "tiny": TINY_PRIMES,
    "small": SMALL_PRIMES,
    "medium": MEDIUM_PRIMES,
    "large": LARGE_PRIMES,
}

WORD_BITS = 32
# About two million words. Use a `SizedFilter` for key sets that exceed this capacity.
MAX_POSITIONS = 2**26

_METADATA_FILE = "_filters.json"


def filter_size(primes: Primes) -> int:
    """Validate the range of the primes and return the filter size in bits, which is the largest prime."""
    if not primes or min(primes) < 2 or max(primes) > MAX_POSITIONS:
        raise ValueError(
            f"a filter needs primes between 2 and {MAX_POSITIONS}, not {list(primes)}"
        )
    return max(primes)


def bit_positions(key: str, primes: Primes) -> Column:
    """Return an array of the key's non-negative bit positions, one per prime."""
    filter_size(primes)
    return F.expr(f"array({', '.join(_position_expr(key, prime) for prime in primes)})")


def build_filter_words(
    df: DataFrame, key: str, *prime_lists: Primes, by: Sequence[str] = ()
) -> DataFrame:
    """Build one filter per group and prime list in a single pass, as (*by, size, word, bits) rows.

    Null keys are skipped, and words with no bits set are omitted. Also supports streaming DataFrames.
    """
    position_structs = ", ".join(
        f"struct({size} AS size, {_position_expr(key, prime)} AS position)"
        for size, primes in zip(map(filter_size, prime_lists), prime_lists, strict=True)
        for prime in primes
    )
    positions = df.filter(F.col(key).isNotNull()).select(
        *by, F.expr(f"inline(array({position_structs}))")
    )
    return pack_positions(positions, [*by, "size"])


def pack_positions(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pack the `position` column into (*by, word, bits) rows."""
    word = F.expr(f"int(position div {WORD_BITS})").alias("word")
    bits = F.expr(f"bit_or(shiftleft(1L, position % {WORD_BITS}))").alias("bits")
    return positions.groupBy(*by, word).agg(bits)


def merge_filter_words(words: DataFrame) -> DataFrame:
    """Merge the filters of all groups, which is equivalent to building a filter from all their keys."""
    return words.groupBy("size", "word").agg(F.bit_or("bits").alias("bits"))


@dataclass(frozen=True)
class PrimeFilter:
    """A membership filter defined by its primes and (word, bits) rows. Probing it never shuffles the input."""

    primes: Primes
    words: DataFrame

    def __post_init__(self) -> None:
        filter_size(self.primes)

    @classmethod
    def of(cls, df: DataFrame, key: str, primes: Primes) -> PrimeFilter:
        """Build a filter from the `key` column of `df`."""
        return cls(primes, build_filter_words(df, key, primes))

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose key passes the filter. Each row is dropped at its first unset bit."""
        words = F.broadcast(self.words.selectExpr("word AS _word", "bits AS _bits"))
        for prime in self.primes:
            is_set = (F.col("_word") == _word_index(key, prime)) & _has_bit(
                F.col("_bits"), key, prime
            )
            df = df.join(words, is_set, "left_semi")
        return df

    def flag(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean `output_col` indicating whether the key passes the filter. Null keys yield false.

        No rows can be dropped early here, so bits are looked up in an array instead of with one join per prime.
        """
        bitmap = self._bitmap()
        bit_checks = (
            _has_bit(F.get(bitmap, _word_index(key, prime)), key, prime)
            for prime in self.primes
        )
        return df.withColumn(
            output_col, F.coalesce(reduce(and_, bit_checks), F.lit(False))
        )

    def _bitmap(self) -> Column:
        """Return a scalar subquery for the dense bitmap as an array of 32-bit words. `MAX_POSITIONS` bounds its size."""
        word_indices = self.words.sparkSession.range(
            0, filter_size(self.primes) // WORD_BITS + 1, numPartitions=1
        )
        padded = (
            self.words.select("word", "bits")
            .union(word_indices.selectExpr("int(id)", "0L"))
            .repartition(1)
        )
        packed = padded.groupBy("word").agg(
            F.expr(f"shiftleft(bigint(word), {WORD_BITS}) | bit_or(bits) AS packed")
        )
        low_bits_expr = f"int(shiftright(shiftleft(one, {WORD_BITS}), {WORD_BITS}))"
        return packed.selectExpr(
            f"transform(sort_array(collect_list(packed)), one -> {low_bits_expr})"
        ).scalar()


@dataclass(frozen=True)
class FilterSet:
    """Persisted filters and their prime lists: the output of `build_filter_words`, keyed by `by` columns and size."""

    words: DataFrame
    prime_lists: Sequence[Primes]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        prime_lists: Sequence[Primes],
        folder: str,
        by: Sequence[str] = (),
    ) -> FilterSet:
        """Build a filter for each group and prime list, and save them all to a new folder."""
        return cls(build_filter_words(df, key, *prime_lists, by=by), prime_lists).save(
            folder
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FilterSet:
        """Load the filters saved by an earlier job."""
        require_complete_output(spark, folder)
        metadata = files.read_json(spark, f"{folder}/{_METADATA_FILE}")
        words = read_published(spark, folder, StructType.fromJson(metadata["schema"]))
        return cls(words, [tuple(primes) for primes in metadata["prime_lists"]])

    def save(self, folder: str) -> FilterSet:
        """Save the filters to a new folder and return a `FilterSet` backed by the written files."""
        if len(set(map(filter_size, self.prime_lists))) < len(self.prime_lists):
            raise ValueError(
                "prime lists that are stored together must differ in their largest prime"
            )
        spark = self.words.sparkSession
        metadata = {
            "prime_lists": self.prime_lists,
            "schema": self.words.schema.jsonValue(),
        }
        with publishing(spark, folder) as staging_dir:
            self.words.write.mode("append").parquet(staging_dir)
            files.write_json(spark, f"{staging_dir}/{_METADATA_FILE}", metadata)
        return FilterSet(
            read_published(spark, folder, self.words.schema), self.prime_lists
        )

    def get(self, size: int, **group_values: Any) -> PrimeFilter:
        """Return the filter identified by its size (largest prime) and a value for each `by` column."""
        by = set(self.words.columns) - {"size", "word", "bits"}
        primes = {filter_size(primes): primes for primes in self.prime_lists}.get(size)
        if primes is None or set(group_values) != by:
            raise KeyError(
                f"no filter of size {size} is stored under {group_values}; the groups are {sorted(by)}"
            )
        words = self.words
        for name, value in {"size": size, **group_values}.items():
            words = words.filter(F.col(name) == value)
        return PrimeFilter(primes, words)


def _position_expr(key: str, prime: int) -> str:
    return f"int(pmod(`{key}`, {prime}))"


def _word_index(key: str, prime: int) -> Column:
    return F.expr(f"int({_position_expr(key, prime)} div {WORD_BITS})")


def _has_bit(bits: Column, key: str, prime: int) -> Column:
    return F.bit_get(bits, F.expr(f"{_position_expr(key, prime)} % {WORD_BITS}")) == 1
