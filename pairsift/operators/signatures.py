"""Compute signatures: join keys that similar texts share and unrelated texts almost never do.

Joining on the grams themselves, even on each text's rarest ones, is quadratic: the number of distinct
short grams is limited, so every gram's bucket grows with the data. A signature hashes many grams at once,
which keeps buckets small at any scale. It depends only on its own text and the scheme, so stored
signatures stay valid as texts are added and removed.

A bag (multiset) of grams is treated as a set of tokens (see `gram_tokens`). `compute_signatures` maps
(*keys, text) rows to rows with these columns:

    *keys, size, signature
    sketch     up to 64 parity bits; the Hamming distance of two sketches is a lower bound on the differing tokens
    home       whether this is the text's own size level; a shared signature counts only if true for either text
    capacity   a pair shares at least this many signatures, minus the number of tokens in which it differs

Every signature is shuffled and sorted, whereas a random collision rejected by the sketches never leaves its task.
Each scheme's `MEETINGS_PER_SIGNATURE` sets how many collisions a join accepts before trying a stricter scheme.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG, Nearness
from pairsift.operators.gram_tokens import (
    GramTokens,
    cache_sized_slices,
    hash_rows,
    expand_counts,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BAG_SIZE = 2**31 - 1
# Two unrelated texts of n grams each are assumed to differ in about 1.5 n grams.
UNRELATED_DIFFERENCE = 1.5
# Reserve one in this many units of capacity as headroom, so that long texts must share many signatures.
SPARE_INTERVAL = 24
# The headroom allows dropping one in this many signatures without missing a pair.
TOLERANCE_INTERVAL = 64
RARITY_SLOTS = 2**19
# A bundled signature has a bundle prefix and a hash of this many bits each. A hash collision only adds a candidate.
BUNDLE_BITS = 24
PARTS_PER_SKETCH = 2

_SIGNATURE_SCHEMA = (
    "size INT, sketch {sketch}, home BOOLEAN, capacity BIGINT, signatures ARRAY<BIGINT>"
)


class SignatureBatch(NamedTuple):
    """Flattened signature lists, where list i holds `counts[i]` signatures of the text at index `text[i]`.

    If set, `sketches` overrides the whole-text sketches: one per signature for a `PrefixScheme`,
    otherwise one per list.
    """

    text: np.ndarray
    home: np.ndarray
    capacity: np.ndarray
    counts: np.ndarray
    signatures: np.ndarray
    sketches: np.ndarray | None = None


Signer = Callable[[GramTokens], SignatureBatch]


class SizeLevel(NamedTuple):
    """Partitioning parameters for one range of bag sizes; `smallest` is the minimum size of a matching bag."""

    smallest: int
    home_from: int
    largest: int
    parts: int
    bits: int


@dataclass(frozen=True)
class CoveringScheme:
    """Exact signature scheme that never misses a similar pair.

    Similar bags differ in fewer than `parts * bits` tokens, so when tokens are hashed into `parts`
    parts, some part holds fewer than `bits` of the differences. Each token also hashes to a
    non-zero vector of `bits` bits, and each non-zero mask selects the tokens of a part whose
    vector shares an odd number of bits with it. Fewer than `bits` vectors cannot span the space,
    so some mask selects none of the differing tokens, and both texts hash the same selection.
    (Arasu, Ganti and Kaushik, VLDB 2006; Pagh, "Locality-sensitive hashing without false
    negatives", SODA 2016.)

    `depth` caps `bits`. Each increment roughly doubles the signature count and makes signatures much more selective.
    """

    nearness: Nearness
    depth: int = 3

    DEPTHS = range(2, 10)
    LEVEL_GROWTH = 1.4
    MEETINGS_PER_SIGNATURE = 1

    @classmethod
    def fitted(cls, nearness: Nearness, texts: int) -> CoveringScheme:
        """Return the lowest-depth scheme with under one expected collision per signature among `texts` unrelated texts."""
        diff_fraction = float(2 * nearness.max_distance / (2 - nearness.max_distance))
        min_selected_tokens = math.log(max(1, texts)) / UNRELATED_DIFFERENCE
        for depth in cls.DEPTHS:
            selected_per_difference = depth * 2 ** (depth - 1) / (2**depth - 1)
            if selected_per_difference >= min_selected_tokens * diff_fraction:
                break
        return cls(nearness, depth)

    def stricter(self) -> CoveringScheme | None:
        """Return the next more selective scheme, or None at the maximum depth."""
        return (
            replace(self, depth=self.depth + 1)
            if self.depth + 1 in self.DEPTHS
            else None
        )

    def levels(self, max_bag_size: int = MAX_BAG_SIZE) -> list[SizeLevel]:
        """Return consecutive ranges of bag sizes. A pair is matched on the home level of its larger bag."""
        threshold = self.nearness.max_distance
        if threshold == 0:
            return [SizeLevel(1, 1, MAX_BAG_SIZE, 1, 1)]
        max_match_size = min(MAX_BAG_SIZE, max(1, max_bag_size) / (1 - threshold))
        levels, home_from, capacity = [], 1, 1
        while home_from <= max_match_size:
            parts = math.ceil(capacity / self.depth)
            bits = math.ceil(capacity / parts)
            capacity = parts * bits
            usable_capacity = capacity - capacity // SPARE_INTERVAL
            max_size = (
                math.ceil(usable_capacity * (2 - threshold) / (2 * threshold)) - 1
            )
            if max_size >= home_from:
                min_size = math.ceil(home_from * (1 - threshold))
                levels.append(
                    SizeLevel(
                        min_size, home_from, min(max_size, MAX_BAG_SIZE), parts, bits
                    )
                )
                home_from = max_size + 1
            capacity = max(capacity + 1, int(capacity * self.LEVEL_GROWTH))
        return levels

    def signer(self) -> Signer:
        """Return a function that computes each bag's signatures on its home level and any higher level it can match on.

        A bag uses only as much of a level's capacity as its largest possible match on that level requires.
        """
        levels = np.array(self.levels())
        depth = self.depth
        ratio = self.nearness.max_distance.as_integer_ratio()

        def compute_batch(bags: GramTokens) -> SignatureBatch:
            return _covering_signatures(bags, levels, depth, *ratio)

        return compute_batch


@dataclass(frozen=True)
class PrefixScheme:
    """Exact scheme for long texts, using just over the minimum of one signature per allowed difference.

    Tokens are hashed into slightly more parts than similar bags can have differences, and each part is
    a signature. A difference changes only one part, so if all texts sort their parts in the same order, similar
    texts share a signature within a prefix just longer than that number (the prefix filter of Chaudhuri,
    Ganti and Kaushik, ICDE 2006). Parts are sorted by the summed `rarities` of their tokens, which excludes
    empty parts and parts made of common grams, where unrelated texts would collide.

    For larger datasets, a higher `depth` sorts the masked selections of a `CoveringScheme` this way
    instead. Similar bags share `parts * bits` selections minus their differences, so a bag can again drop
    its most common ones, as many as `parts * bits` exceeds its required capacity.

    A sketch of an entire long text filters nothing, so each signature has a sketch of its own part and the next few.
    Treat the parts as a ring. By the cycle lemma, the guaranteed number of shared signatures lie in parts where
    every window starting there has fewer than `bits` differences per part (Qin and Xiao, "Pigeonring", VLDB 2018).
    Collisions whose sketches differ in more than `sketch_tolerance` bits can therefore be discarded.
    """

    nearness: Nearness
    rarities: bytes = field(default=b"\1", repr=False)
    depth: int = 1

    LEVEL_GROWTH = 1.5
    PARTS_PER_DIFFERENCE = 1.1
    MEETINGS_PER_SIGNATURE = 64
    # Random bits do not compress and dominate the shuffle size. A hash collision only adds a false candidate.
    SIGNATURE_BITS, SKETCH_BITS = 40, 32

    @property
    def sketch_tolerance(self) -> int:
        """Maximum number of differences in the window of parts covered by a required signature's sketch."""
        return self.depth + 3

    @classmethod
    def fitted(cls, nearness: Nearness, sample: Sequence[str]) -> PrefixScheme:
        """Fit token rarities to the sample's document frequencies. The sample does not affect which pairs are found."""
        return cls(nearness, _build_rarity_table(sample, nearness.q))

    def stricter(self) -> PrefixScheme | None:
        """Return the next more selective scheme with the same rarities, or None at the maximum depth."""
        return (
            replace(self, depth=self.depth + 1)
            if self.depth + 1 in CoveringScheme.DEPTHS
            else None
        )

    def levels(self) -> list[SizeLevel]:
        """Return size levels as in `CoveringScheme`. Wider ranges would give fewer signatures but sparser parts."""
        threshold = self.nearness.max_distance
        levels = []
        home_from = 1
        while home_from <= MAX_BAG_SIZE:
            max_size = min(MAX_BAG_SIZE, int(home_from * self.LEVEL_GROWTH))
            capacity = int(
                (1 + 2 * max_size * threshold // (2 - threshold))
                * self.PARTS_PER_DIFFERENCE
            )
            min_size = math.ceil(home_from * (1 - threshold))
            parts = math.ceil(capacity / self.depth)
            levels.append(
                SizeLevel(
                    min_size, home_from, max_size, parts, math.ceil(capacity / parts)
                )
            )
            home_from = max_size + 1
        return levels

    def signer(self) -> Signer:
        """Return a function that hashes each bag's rarest selections on every level it can match on."""
        levels = np.array(self.levels())
        depth = self.depth
        ratio = self.nearness.max_distance.as_integer_ratio()
        rarities = np.frombuffer(self.rarities, np.uint8)
        window_budget = self.sketch_tolerance + 1
        unused_bits = 64 - self.SIGNATURE_BITS
        sketch_bits = self.SKETCH_BITS

        def compute_batch(bags: GramTokens) -> SignatureBatch:
            text_idx, is_home, capacity, parts, bits = _assign_levels(
                bags, levels, *ratio
            )
            tokens, cells = _assign_token_cells(bags, text_idx, parts, bits, depth)
            token_rarities = rarities[tokens.view(np.int64) & len(rarities) - 1].astype(
                np.uint64
            )
            token_sums, rarity_sums = (
                _masked_sums(values, cells, parts.sum(), depth)
                for values in (tokens, token_rarities)
            )
            bag_idx, part_idx = expand_counts(parts)
            row, mask = expand_counts((1 << bits[bag_idx]) - 1)
            num_selections = parts * ((1 << bits) - 1)
            prefix_lengths, (selection_bag_idx, rank) = num_selections - (
                parts * bits - capacity
            ), expand_counts(num_selections)
            order = np.argsort(
                (selection_bag_idx << 40) - rarity_sums[row, mask + 1].view(np.int64),
                kind="stable",
            )
            prefix_idx = order[rank < prefix_lengths[selection_bag_idx]]
            row, mask = row[prefix_idx], mask[prefix_idx]
            signatures = hash_rows(
                hash_rows(parts[bag_idx], bits[bag_idx], part_idx)[row],
                mask,
                token_sums[row, mask + 1],
            )
            sketches = _segment_parity_sketches(
                tokens,
                cells >> depth,
                parts,
                np.minimum(parts, window_budget // bits),
                sketch_bits,
            )
            return SignatureBatch(
                text_idx,
                is_home,
                capacity,
                prefix_lengths,
                signatures << unused_bits,
                sketches[row],
            )

        return compute_batch


@dataclass(frozen=True)
class CombinationScheme:
    """Exact scheme for many short texts at a loose threshold, where `CoveringScheme` needs hundreds of signatures each.

    Tokens are hashed into `parts` and sorted by their `rarities`. A signature is any combination of `bits` tokens
    from one part, so none is nearly empty. After a part's first `bits - 1` tokens, each further token completes
    some combinations. A bag's prefix is extended until it has more such tokens than a matching bag can lack.
    Whichever tokens are missing, a full combination remains, so the first combination that two similar bags
    share is a signature of both. (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, "Local similarity search for
    unstructured text", SIGMOD 2016.)

    `depth` caps `bits`. Bags that may differ in more tokens than a sketch can detect use covering signatures,
    of which a pair must share many. Their parts are sketched in groups. A group with `bits` differences per part
    contributes nothing to that guaranteed count, so collisions beyond `sketch_tolerance` can be discarded.

    Signatures with the same rarest token form a bundle, identified by their leading bits. A bag has several
    times fewer bundles than signatures, so a join can confine it to a few tasks (see `JoinRound.route`).
    """

    nearness: Nearness
    rarities: bytes = field(default=b"\1", repr=False)
    depth: int = 3

    DEPTHS = range(2, 6)
    LOSSES_PER_PART = 2
    MOST_LOSSES = 20
    LARGEST_BAG = 256
    LOOSE_FROM = Fraction(1, 5)
    MEETINGS_PER_SIGNATURE = 256

    @property
    def sketch_tolerance(self) -> int:
        """Maximum number of differences in the group of parts containing a required covering signature."""
        return PARTS_PER_SKETCH * max(level.bits for level in self.levels()[1]) - 1

    @classmethod
    def suits(cls, nearness: Nearness, mean_length: float) -> bool:
        """Check whether the threshold is loose and texts of about this length would get combination signatures."""
        return (
            nearness.max_distance >= cls.LOOSE_FROM
            and mean_length * nearness.max_distance < cls.MOST_LOSSES * 2 / 3
        )

    @classmethod
    def fitted(cls, nearness: Nearness, sample: Sequence[str]) -> CombinationScheme:
        """Fit token rarities as in `PrefixScheme`. The sample does not affect which pairs are found."""
        return cls(nearness, _build_rarity_table(sample, nearness.q))

    def stricter(self) -> CombinationScheme | None:
        """Return the next more selective scheme with the same rarities, or None at the maximum depth."""
        return (
            replace(self, depth=self.depth + 1)
            if self.depth + 1 in self.DEPTHS
            else None
        )

    def levels(self) -> tuple[list[SizeLevel], list[SizeLevel]]:
        """Return the combination levels for small bags and the covering levels for all larger ones."""
        threshold = self.nearness.max_distance

        def get_parts_and_bits(size: int) -> tuple[int, int]:
            max_missing = int(size * threshold)
            parts = max_missing // self.LOSSES_PER_PART + 1
            return parts, min(self.depth, (size - max_missing - 1) // parts + 1)

        def make_level(
            home_from: int, max_size: int, parts: int, bits: int
        ) -> SizeLevel:
            return SizeLevel(
                math.ceil(home_from * (1 - threshold)), home_from, max_size, parts, bits
            )

        small_sizes = [
            size
            for size in range(1, self.LARGEST_BAG + 1)
            if size * threshold < self.MOST_LOSSES
        ]
        size_groups = [
            (list(sizes), shape)
            for shape, sizes in groupby(small_sizes, get_parts_and_bits)
        ]
        covering_levels = [
            level
            for level in CoveringScheme(self.nearness, self.depth + 2).levels()
            if level.largest > small_sizes[-1]
        ]
        return (
            [make_level(sizes[0], sizes[-1], *shape) for sizes, shape in size_groups],
            [
                make_level(
                    max(level.home_from, small_sizes[-1] + 1),
                    level.largest,
                    level.parts,
                    level.bits,
                )
                for level in covering_levels
            ],
        )

    def signer(self) -> Signer:
        """Return a function that computes each bag's signatures on every level it can match on."""
        small_levels, large_levels = map(np.array, self.levels())
        rarities = np.frombuffer(self.rarities, np.uint8)
        ratio = self.nearness.max_distance.as_integer_ratio()

        def compute_batch(bags: GramTokens) -> SignatureBatch:
            batches = _combination_signatures(
                bags, small_levels, rarities, *ratio
            ), _covering_signatures_by_part(bags, large_levels, rarities, *ratio)
            return SignatureBatch(*map(np.concatenate, zip(*batches, strict=True)))

        return compute_batch


@dataclass(frozen=True)
class MinHashScheme:
    """Approximate scheme with a small, fixed number of signatures per text, at the cost of a few missed pairs.

    Each signature, or band, hashes the minimum token under `width` permutations, which two bags of
    similarity s share with probability `s ** width` (Broder, 1997). Wider bands keep buckets small on
    larger datasets, but require more bands. `miss_rate` is the probability of missing a pair exactly at the
    threshold; it is lower for more similar pairs. Whether a pair is found depends only on its two texts.
    """

    nearness: Nearness = DEFAULT_SIMILARITY_CONFIG
    width: int = 6
    miss_rate: float = 0.04

    MEETINGS_PER_SIGNATURE = 1

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.miss_rate < 1:
            raise ValueError(
                f"the width must be positive and the miss rate between 0 and 1: {self}"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed to stay within `miss_rate`."""
        band_miss_rate = 1 - float(1 - self.nearness.max_distance) ** self.width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def stricter(self) -> None:
        """Return None: a stricter scheme would find different pairs, making the result depend on the other texts."""

    def signer(self) -> Signer:
        """Return a function that computes one signature per band for each bag."""
        multipliers = (
            hash_rows(np.arange(self.bands * self.width)).reshape(
                self.bands, self.width
            )
            | 1
        )

        def compute_batch(bags: GramTokens) -> SignatureBatch:
            min_hashes = (
                [
                    np.minimum.reduceat(bags.tokens * factor, bags.starts)
                    for factor in band
                ]
                for band in multipliers
            )
            signatures = np.column_stack([hash_rows(*band) for band in min_hashes])
            text_idx = np.arange(len(bags.sizes))
            is_home = np.ones(len(text_idx), bool)
            counts = np.full_like(text_idx, len(multipliers))
            return SignatureBatch(
                text_idx, is_home, np.zeros_like(text_idx), counts, signatures.ravel()
            )

        return compute_batch


SignatureScheme = CoveringScheme | PrefixScheme | CombinationScheme | MinHashScheme


def compute_signatures(
    texts: DataFrame, keys: list[str], scheme: SignatureScheme
) -> DataFrame:
    """Compute the signatures of texts that have at least one gram. Runs per partition, without a shuffle."""
    compute_batch = scheme.signer()
    q = scheme.nearness.q
    has_signature_sketches = isinstance(scheme, PrefixScheme)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in cache_sized_slices(batch["text"])
        ):
            bags = GramTokens.of(
                [text.ljust(q) for text in chunk["text"].to_pylist()], q
            )
            text_idx, is_home, capacity, counts, signatures, sketches = compute_batch(
                bags
            )
            signature_lists = _listed(signatures, counts)
            sketches = bags.sketches()[text_idx] if sketches is None else sketches
            sketch_col = (
                _listed(sketches, counts) if has_signature_sketches else sketches
            )
            metadata_cols = {
                "size": bags.sizes[text_idx].astype(np.int32),
                "sketch": sketch_col,
                "home": is_home,
            }
            key_cols = {key: chunk[key].take(text_idx) for key in keys}
            yield pa.record_batch(
                {
                    **key_cols,
                    **metadata_cols,
                    "capacity": capacity,
                    "signatures": signature_lists,
                }
            )

    signature_schema = StructType.fromDDL(
        _SIGNATURE_SCHEMA.format(
            sketch="ARRAY<BIGINT>" if has_signature_sketches else "BIGINT"
        )
    )
    output_schema = StructType([*texts.select(keys).schema, *signature_schema])
    signatures_df = texts.select(
        *keys, F.make_valid_utf8("text").alias("text")
    ).mapInArrow(process_batches, output_schema)
    if has_signature_sketches:
        exploded_cols = [
            F.inline(F.arrays_zip("signatures", "sketch")).alias("signature", "sketch")
        ]
    else:
        exploded_cols = [F.explode("signatures").alias("signature"), "sketch"]
    return signatures_df.select(*keys, "size", *exploded_cols, "home", "capacity")


def _listed(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()).astype(np.int32), values.view(np.int64)
    )


def _segment_parity_sketches(
    tokens: np.ndarray,
    rows: np.ndarray,
    parts: np.ndarray,
    window_sizes: np.ndarray,
    sketch_bits: int,
) -> np.ndarray:
    """Return a parity sketch for each part, covering the circular window of its text's parts that starts there."""
    parities = np.zeros(parts.sum(), np.uint64)
    np.bitwise_xor.at(parities, rows, np.uint64(1) << (tokens >> 16 & sketch_bits - 1))
    (bag_idx, part_idx), sketches = expand_counts(parts), parities.copy()
    first_row = (parts.cumsum() - parts)[bag_idx]
    ring_size = parts[bag_idx]
    window_size = window_sizes[bag_idx]
    for step in range(1, window_sizes.max(initial=0)):
        sketches ^= parities[first_row + (part_idx + step) % ring_size] * (
            step < window_size
        )
    return sketches


def _build_rarity_table(sample: Sequence[str], q: int) -> bytes:
    """Build a table with one byte per token hash slot, holding its scaled inverse document frequency in the sample."""
    if not sample:
        return b"\1"
    slots = GramTokens.of(sample, q).tokens % RARITY_SLOTS
    doc_freq = np.bincount(slots.view(np.int64), minlength=RARITY_SLOTS)
    return (
        (16 * np.log((len(sample) + 1) / (doc_freq + 0.5)))
        .clip(1, 255)
        .astype(np.uint8)
        .tobytes()
    )


def _covering_signatures(
    bags: GramTokens, levels: np.ndarray, depth: int, numerator: int, denominator: int
) -> SignatureBatch:
    """Compute covering signatures for the bags whose sizes fall within the given levels."""
    text_idx, is_home, capacity, parts, bits = _assign_levels(
        bags, levels, numerator, denominator
    )
    row, _, signatures = _mask_signatures(
        *_assign_token_cells(bags, text_idx, parts, bits, depth),
        capacity,
        parts,
        bits,
        depth,
    )
    bag_idx, _ = expand_counts(parts)
    return SignatureBatch(
        text_idx, is_home, capacity, np.bincount(bag_idx[row]), signatures
    )


def _covering_signatures_by_part(
    bags: GramTokens,
    levels: np.ndarray,
    rarities: np.ndarray,
    numerator: int,
    denominator: int,
) -> SignatureBatch:
    """Like `_covering_signatures`, but with bundle prefixes and one list per part, carrying its group's sketch."""
    text_idx, is_home, capacity, parts, bits = _assign_levels(
        bags, levels, numerator, denominator
    )
    (bag_idx, part_idx), depth = expand_counts(parts), int(levels[:, -1].max())
    tokens, cells = _assign_token_cells(bags, text_idx, parts, bits, depth)
    row, mask, signatures = _mask_signatures(
        tokens, cells, capacity, parts, bits, depth
    )
    rarity_keys = (
        rarities[tokens.view(np.int64) & len(rarities) - 1].astype(np.uint64) << 56
        | tokens >> 8
    )
    signatures = _add_bundle_prefix(
        _masked_maxima(rarity_keys, cells, len(part_idx), depth)[row, mask] << 8,
        signatures,
    )

    group_idx = np.arange(len(part_idx)) - part_idx % PARTS_PER_SKETCH
    parities = np.zeros(len(part_idx), np.uint64)
    np.bitwise_xor.at(
        parities, group_idx[cells >> depth], np.uint64(1) << (tokens >> 16 & 63)
    )
    counts = np.bincount(row, minlength=len(part_idx))
    return SignatureBatch(
        text_idx[bag_idx],
        is_home[bag_idx],
        capacity[bag_idx],
        counts,
        signatures,
        parities[group_idx].view(np.int64),
    )


def _mask_signatures(
    tokens: np.ndarray,
    cells: np.ndarray,
    capacity: np.ndarray,
    parts: np.ndarray,
    bits: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, ...]:
    """Return (global part index, mask, signature) for the selections needed to reach each text's capacity."""
    token_sums = _masked_sums(tokens, cells, parts.sum(), depth)
    bag_idx, part_idx = expand_counts(parts)
    row, mask = expand_counts(
        (1 << np.clip(capacity[bag_idx] - part_idx * bits[bag_idx], 0, bits[bag_idx]))
        - 1
    )
    return (
        row,
        mask + 1,
        hash_rows(
            hash_rows(parts[bag_idx], bits[bag_idx], part_idx)[row],
            mask,
            token_sums[row, mask + 1],
        ),
    )


def _add_bundle_prefix(rarest_tokens: np.ndarray, signatures: np.ndarray) -> np.ndarray:
    return (
        rarest_tokens >> 64 - BUNDLE_BITS << BUNDLE_BITS
        | signatures >> 64 - BUNDLE_BITS
    )


def _combination_signatures(
    bags: GramTokens,
    levels: np.ndarray,
    rarities: np.ndarray,
    numerator: int,
    denominator: int,
) -> SignatureBatch:
    """Compute signatures from combinations of the rarest tokens, for the bags whose sizes fall within the given levels."""
    text_idx, level_idx = np.nonzero(
        (bags.sizes[:, None] >= levels[:, 0]) & (bags.sizes[:, None] <= levels[:, 2])
    )
    size, (_, home_from, _, parts, bits) = bags.sizes[text_idx], levels[level_idx].T
    is_home = size >= home_from
    min_match_size = np.where(
        is_home, size - size * numerator // denominator, home_from
    )
    max_missing = (size * denominator - min_match_size * (denominator - numerator)) // (
        2 * denominator - numerator
    )
    tokens, tokens_per_part = _rarest_tokens_by_part(
        bags, text_idx, parts, bits, max_missing, rarities
    )

    bag_idx, _ = expand_counts(parts)
    row, rarest_tokens, sums = _combination_sums(tokens, tokens_per_part, bits[bag_idx])
    signatures = _add_bundle_prefix(
        rarest_tokens, hash_rows(home_from[bag_idx[row]], sums)
    )[np.argsort(row, kind="stable")]
    counts = np.bincount(bag_idx[row], minlength=len(text_idx))
    return SignatureBatch(
        text_idx,
        is_home,
        np.zeros_like(text_idx),
        counts,
        signatures,
        bags.sketches()[text_idx],
    )


def _rarest_tokens_by_part(
    bags: GramTokens,
    text_idx: np.ndarray,
    parts: np.ndarray,
    bits: np.ndarray,
    max_missing: np.ndarray,
    rarities: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select enough of each bag's rarest tokens that a full combination remains if `max_missing` are removed.

    Returns the tokens grouped by part, and the token count of each part.
    """
    size = bags.sizes[text_idx]
    bag_idx, offset = expand_counts(size)
    tokens = bags.tokens[bags.starts[text_idx][bag_idx] + offset]
    tokens = tokens[
        np.lexsort(
            (
                tokens,
                bag_idx << 8 | ~rarities[tokens.view(np.int64) & len(rarities) - 1],
            )
        )
    ]
    row = (parts.cumsum() - parts)[bag_idx] + (
        (tokens >> 33).view(np.int64) * parts[bag_idx] >> 31
    )
    part_order = np.argsort(row, kind="stable")
    rank_in_part = np.empty_like(row)
    rank_in_part[part_order] = expand_counts(np.bincount(row))[1]
    completes_combination = rank_in_part >= bits[bag_idx] - 1
    num_completed = completes_combination.cumsum() - completes_combination
    prefix_idx = part_order[
        (
            num_completed - num_completed[size.cumsum() - size][bag_idx]
            <= max_missing[bag_idx]
        )[part_order]
    ]
    return tokens[prefix_idx], np.bincount(row[prefix_idx], minlength=parts.sum())


def _combination_sums(
    values: np.ndarray, counts: np.ndarray, widths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (i, first value, sum) for every combination of `widths[i]` out of the `counts[i]` values in group i."""
    starts = counts.cumsum() - counts
    shapes = counts << 8 | widths
    group_ids = [counts[:0]]
    first_values = [values[:0]]
    sums = [values[:0]]
    for shape in np.unique(shapes[counts >= widths]).tolist():
        group_idx = np.flatnonzero(shapes == shape)
        offsets = np.array(list(combinations(range(shape >> 8), shape & 255)))
        group_ids.append(group_idx.repeat(len(offsets)))
        first_values.append(values[starts[group_idx, None] + offsets[:, 0]].ravel())
        sums.append(values[starts[group_idx, None, None] + offsets].sum(axis=2).ravel())
    return np.concatenate(group_ids), np.concatenate(first_values), np.concatenate(sums)


def _assign_levels(
    bags: GramTokens, levels: np.ndarray, numerator: int, denominator: int
) -> tuple[np.ndarray, ...]:
    """Return (text index, home flag, capacity, parts, bits) per bag and level, at distance `numerator / denominator`."""
    text_idx, level_idx = np.nonzero(
        (bags.sizes[:, None] >= levels[:, 0]) & (bags.sizes[:, None] <= levels[:, 2])
    )
    size, (_, home_from, max_size, parts, bits) = (
        bags.sizes[text_idx],
        levels[level_idx].T,
    )
    max_match_size = np.minimum(
        max_size, size * denominator // (denominator - numerator)
    )
    min_capacity = 1 + (size + max_match_size) * numerator // (
        2 * denominator - numerator
    )
    return (
        text_idx,
        size >= home_from,
        np.minimum(parts * bits, min_capacity * (SPARE_INTERVAL + 1) // SPARE_INTERVAL),
        parts,
        bits,
    )


def _assign_token_cells(
    bags: GramTokens,
    text_idx: np.ndarray,
    parts: np.ndarray,
    bits: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the given texts' tokens and their cell indexes, each packing the global part index and the token's vector."""
    sizes = bags.sizes[text_idx]
    bag_idx, offset = expand_counts(sizes)
    tokens = bags.tokens[bags.starts[text_idx].repeat(sizes) + offset]
    row = (parts.cumsum() - parts).repeat(sizes) + (
        (tokens >> 33).view(np.int64) * parts[bag_idx] >> 31
    )
    vector = 1 + ((tokens & 0xFFFF).view(np.int64) * ((1 << bits) - 1)[bag_idx] >> 16)
    return tokens, row << depth | vector


def _masked_sums(
    values: np.ndarray, cells: np.ndarray, num_parts: int, depth: int
) -> np.ndarray:
    """Return one row per part, where column m is twice the sum of the values of the tokens selected by mask m."""
    sums = np.zeros((num_parts, 1 << depth), np.uint64)
    np.add.at(sums.reshape(-1), cells, values)
    # The Walsh-Hadamard transform counts each token negatively under the masks that select it.
    for bit in range(depth):
        halves = sums.reshape(-1, 2, 1 << bit)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return sums[:, :1] - sums


def _masked_maxima(
    values: np.ndarray, cells: np.ndarray, num_parts: int, depth: int
) -> np.ndarray:
    """Like `_masked_sums`, but return the maximum of the selected values, or 0 if none are selected."""
    maxima = np.zeros((num_parts, 1 << depth), np.uint64)
    vectors = range(1 << depth)
    np.maximum.at(maxima.reshape(-1), cells, values)
    vectors_by_mask = (
        [vector for vector in vectors if (vector & mask).bit_count() % 2]
        for mask in vectors
    )
    return np.column_stack(
        [maxima[:, selected].max(axis=1, initial=0) for selected in vectors_by_mask]
    )
