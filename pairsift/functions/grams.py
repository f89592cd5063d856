"""Expressions over a text's multiset (bag) of n-grams: its overlapping substrings of q code points.

The functions take column names and run in O(n log n) time in the text length. Extracting n-grams
with `substring` would be quadratic, because each call scans the UTF-8 bytes from the start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grams(text: str, q: int) -> Column:
    """Return the n-grams in text order, including duplicates; empty if the text is shorter than q."""
    return F.expr(_ngrams_sql(f"`{text}`", q))


def bag_size(text: str, q: int) -> Column:
    """Return the number of n-grams in the text; 0 if it is null or shorter than q."""
    return F.expr(_ngram_count_sql(f"`{text}`", q))


def bag_key(text: str, q: int) -> Column:
    """Concatenate the sorted n-grams into a key that two texts share if and only if their multisets are equal."""
    return F.expr(_multiset_key_sql(f"`{text}`", q))


def gram_counts(text: str, q: int) -> Column:
    """Return the multiset as an array of (gram, n) structs, one per distinct n-gram."""
    count_struct = f"struct(left(run, {q}) AS gram, int(length(run) div {q}) AS n)"
    return F.expr(
        f"transform({_ngram_runs_sql(f'`{text}`', q)}, run -> {count_struct})"
    )


def count_common_ngrams(x: str, y: str, q: int) -> Column:
    """Return the multiset intersection size (the sum of each n-gram's minimum count); 0 if either text is null.

    Similar texts usually share a prefix and a suffix, so only the part in between is split into n-grams.
    """
    x, y = f"`{x}`", f"`{y}`"
    stripped_pair = _strip_prefix_and_reverse_sql(
        _strip_prefix_and_reverse_sql(f"array({x}, {y})", f"length({x})", q),
        f"length({x})",
        q,
    )
    token_sets = (
        f"transform({stripped_pair}, middle -> {_numbered_ngrams_sql('middle', q)})"
    )
    x_only_count = (
        f"transform(array({token_sets}), two -> size(array_except(two[0], two[1])))[0]"
    )
    x_count = _ngram_count_sql(x, q)
    return F.expr(
        f"CASE WHEN {x} = {y} THEN {x_count} WHEN {x} <> {y} THEN {x_count} - {x_only_count} ELSE 0 END"
    )


def get_differing_ngrams(x: str, y: str, q: int) -> Column:
    """Return the distinct n-grams whose counts differ between the two texts."""
    counts_equal = F.map_zip_with(
        F.map_from_entries(gram_counts(x, q)),
        F.map_from_entries(gram_counts(y, q)),
        lambda _, x_count, y_count: x_count.eqNullSafe(y_count),
    )
    return F.map_keys(F.map_filter(counts_equal, lambda _, is_equal: ~is_equal))


def _ngram_count_sql(text: str, q: int) -> str:
    return f"greatest(length({text}) - {q - 1}, 0)"


def _ngrams_sql(text: str, q: int) -> str:
    return f"regexp_extract_all({text}, '(?s)(?=(.{{{q}}})).', 1)"


def _multiset_key_sql(text: str, q: int) -> str:
    return f"array_join(sort_array({_ngrams_sql(text, q)}), '')"


def _ngram_runs_sql(text: str, q: int) -> str:
    """Split the multiset key into runs of identical n-grams: `abab` (q = 2) gives `abab, ba`."""
    return (
        rf"regexp_extract_all({_multiset_key_sql(text, q)}, r'(?s)(.{{{q}}})\1*+', 0)"
    )


def _numbered_ngrams_sql(text: str, q: int) -> str:
    """Number each n-gram occurrence so that set operations count duplicates: `ab` three times gives `ab1, ab2, ab3`."""
    numbered_run = f"transform(sequence(1, length(run) div {q}), occurrence -> left(run, {q}) || string(occurrence))"
    return f"flatten(transform({_ngram_runs_sql(text, q)}, run -> if(length(run) = {q}, array(run || '1'), {numbered_run})))"


def _strip_prefix_and_reverse_sql(
    text_pair: str, max_prefix_length: str, q: int
) -> str:
    """Strip the common prefix's n-grams from an array of two different texts, then reverse both texts.

    The prefix is removed in chunks that halve in size at each step. Reversing both texts preserves
    their common n-gram count, and lets a second call strip the common suffix.
    """
    chunk_size = "shiftleft(1, halvings)"
    return f"""aggregate(
        sequence(int(log2({max_prefix_length} + 1)), 0, -1),
        {text_pair},
        (rests, halvings) -> if(
            left(rests[0], {chunk_size} + {q - 1}) = left(rests[1], {chunk_size} + {q - 1}),
            transform(rests, rest -> substr(rest, {chunk_size} + 1)),
            rests
        ),
        rests -> transform(rests, rest -> reverse(rest))
    )"""
