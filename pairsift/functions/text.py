"""Trimming, normalisation and strict parsing of text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+0000 to U+0020: the ASCII control characters and the space.
TRIM_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces and control characters."""
    text = F.col(text) if isinstance(text, str) else text
    # `btrim` with a character set indexes the whole string, so only apply it to values that need trimming.
    min_boundary_code = F.least(F.ascii(text), F.ascii(F.substring(text, -1, 1)))
    return F.when(
        min_boundary_code <= ord(" "), F.btrim(text, F.lit(TRIM_CHARS))
    ).otherwise(text)


def folded(text: Column | str) -> Column:
    """Lowercase the text, normalise Greek final sigma, and collapse each run of word separators to an underscore."""
    lowercased = F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))
    return F.regexp_replace(lowercased, "[ _-]+", "_")


def parse_strict_integer(field: Column, type_name: str) -> Column:
    """Cast a field of optionally signed ASCII digits to `type_name`; return null on other input or overflow.

    A plain cast would also accept padded numbers.
    """
    return F.when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast(type_name))


def substring_after(text: Column | str, separator: str) -> Column:
    """Return everything after the first occurrence of a single-character separator, verbatim."""
    return F.substr(text, F.instr(text, separator) + 1)


def join_fields(*fields: str) -> Column:
    """Concatenate the named columns with commas, without quoting. Nulls become empty fields."""
    return F.array_join(
        F.array(*[F.col(field).cast("string") for field in fields]), ",", ""
    )


def format_key_value_line(key: str, *fields: str) -> Column:
    """Format a key-value line: the key, a tab, then the comma-separated fields."""
    return F.concat(F.col(key).cast("string"), F.lit("\t"), join_fields(*fields))
