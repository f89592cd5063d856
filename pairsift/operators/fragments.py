"""A persistent substring index that finds every text containing a given fragment.

The index stores the suffix at each position of a text, truncated to a fixed width. A fragment up to
that width is a prefix of such a suffix, so the lookup matches only texts that contain it. A longer
fragment is looked up by its rarest substring of that width, and the few candidates are then verified.
Joining on short n-grams instead would compare each fragment with a constant fraction of all texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.operators.joins import lookup_join
from pairsift.operators.keys import keep_first
from pairsift.operators.skew import ProfiledTable, many_to_many_join
from pairsift.operators.text_index import TextSizeBounds
from pairsift.session import (
    is_auto_broadcast,
    repartition_to_all_cores,
    get_shuffle_partitions,
    choose_task_count,
)
from pairsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    scratch_scope,
)
from pairsift.sources.store import VersionedStore

MIN_FRAGMENT_LENGTH = 2
WINDOW_WIDTH = 8
# Document frequencies are stored only above this threshold; all other suffixes are treated as equally rare.
MAX_RARE_DOC_FREQUENCY = 4
# The hit count grows with fragments * texts, so partitions are sized from it rather than from either input.
LEAST_HITS_PER_TASK = 100_000
MOST_HITS_PER_TASK = 2_000_000


class FragmentIndex:
    """A substring index stored as `texts`, `suffixes` and `frequencies` tables, each clustered by its lookup key."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)

    def create(self, df: DataFrame, text: str, width: int = WINDOW_WIDTH) -> None:
        """Index the distinct texts of a column. A larger `width` gives a larger index but fewer candidates to verify."""
        if width < MIN_FRAGMENT_LENGTH:
            raise ValueError(
                f"the width must be at least {MIN_FRAGMENT_LENGTH}, not {width}"
            )
        with scratch_scope(self.store.spark), self.store.first_commit(width=width):
            hashed_texts = (
                _distinct_texts(df, text)
                .toDF("text")
                .withColumn("handle", F.xxhash64("text"))
            )
            texts, metrics = materialize_with_metrics(
                hashed_texts, extent=TextSizeBounds.aggregate()
            )
            text_count, char_count, _ = metrics["extent"]
            self.store.replace(
                "texts",
                texts,
                ["text", "handle"],
                cluster_by="handle",
                expected_rows=text_count,
            )

            suffixes = repartition_to_all_cores(texts).select(
                "handle", _explode_substrings("text", MIN_FRAGMENT_LENGTH, width)
            )
            suffixes, key_cols = suffixes.select("*", _prefix_key("suffix")), [
                "handle",
                "suffix",
                "head",
            ]
            suffixes = self.store.replace(
                "suffixes",
                suffixes,
                key_cols,
                cluster_by="head",
                expected_rows=char_count,
            )
            doc_freqs = (
                suffixes.filter(F.length("suffix") == width)
                .groupBy("suffix")
                .agg(F.count("*").alias("texts"))
            )
            self.store.replace(
                "frequencies",
                doc_freqs.filter(F.col("texts") > MAX_RARE_DOC_FREQUENCY),
                "suffix",
                cluster_by="suffix",
            )

    def search(self, df: DataFrame, fragment_col: str) -> DataFrame:
        """Return (fragment, text, position) for each distinct fragment and each text that contains it.

        Matching is case-sensitive. `position` is the 1-based code point index of the first occurrence. Null
        fragments and those shorter than `MIN_FRAGMENT_LENGTH` code points have no matches.
        """
        candidates = self.candidates(df, fragment_col)
        texts = self.store.read("texts", near=candidates.rows)
        num_tasks = self._tasks(candidates.measured["rows"])
        if num_tasks > get_shuffle_partitions(
            self.store.spark
        ) and not is_auto_broadcast(texts):
            joined = candidates.plan("handle").join(
                candidates.rows, texts, tasks=num_tasks
            )
        else:
            joined = candidates.join(texts, "handle")
        return joined.selectExpr(
            "fragment", "text", "instr(text, fragment) AS position"
        ).filter("position > 0")

    def candidates(self, df: DataFrame, fragment_col: str) -> ProfiledTable:
        """Return the distinct (fragment, handle) pairs where the text contains the fragment's anchor substring."""
        fragments = _distinct_texts(df, fragment_col).toDF("fragment")
        is_long = F.length("fragment") > self.store.notes["width"]
        matches = self._holders(fragments.filter(~is_long)).unionByName(
            self._anchor_holders(fragments.filter(is_long))
        )
        return ProfiledTable.of(matches, "handle")

    def _holders(self, fragments: DataFrame) -> DataFrame:
        """Return (fragment, handle) for short fragments, which are their own anchors and produce nearly all hits."""
        fragments, metrics = materialize_with_metrics(
            fragments, widths=F.collect_set(F.length("fragment"))
        )
        width = F.explode(F.lit(sorted(metrics["widths"])).cast("array<int>")).alias(
            "width"
        )
        suffixes = self.store.read(
            "suffixes", near=fragments.select(_prefix_key("fragment"))
        ).select("*", width)
        prefixes = suffixes.filter("width <= length(suffix)").selectExpr(
            "left(suffix, width) AS fragment", "handle"
        )
        hits, hit_count = materialize_with_count(
            lookup_join(prefixes, fragments, "fragment", "left_semi")
        )
        return hits.repartition(self._tasks(hit_count), "fragment", "handle").distinct()

    def _anchor_holders(self, fragments: DataFrame) -> DataFrame:
        """Return (fragment, handle) for long fragments by matching their anchors to full-width suffixes."""
        anchors = materialize(self._anchors(fragments))
        suffixes = self.store.read(
            "suffixes", near=anchors.select(_prefix_key("anchor"))
        )
        full_width = suffixes.filter(
            F.length("suffix") == self.store.notes["width"]
        ).selectExpr("suffix AS anchor", "handle")
        postings = materialize(
            lookup_join(
                full_width, anchors.select("anchor").distinct(), "anchor", "left_semi"
            )
        )
        return many_to_many_join(postings, anchors, "anchor").drop("anchor")

    def _tasks(self, hit_count: int) -> int:
        return choose_task_count(
            self.store.spark, hit_count, LEAST_HITS_PER_TASK, MOST_HITS_PER_TASK
        )

    def _anchors(self, fragments: DataFrame) -> DataFrame:
        """Return (fragment, anchor), where the anchor is the rarest full-width substring of each long fragment."""
        width = self.store.notes["width"]
        substrings = ProfiledTable.of(
            fragments.select("fragment", _explode_substrings("fragment", width, width)),
            "suffix",
        )
        with_freqs = substrings.join(
            self.store.read("frequencies", near=substrings.rows), "suffix", "left"
        )
        return keep_first(with_freqs, "fragment", ["texts", "suffix"]).selectExpr(
            "fragment", "suffix AS anchor"
        )


def _distinct_texts(df: DataFrame, name: str) -> DataFrame:
    return df.select(name).filter(F.length(name) >= MIN_FRAGMENT_LENGTH).distinct()


def _explode_substrings(name: str, min_length: int, max_length: int) -> Column:
    """Explode a column into its distinct suffixes of at least `min_length` code points, truncated to `max_length`."""
    substrings = F.regexp_extract_all(
        name, F.lit(f"(?s)(?=(.{{{min_length},{max_length}}}))."), 1
    )
    return F.explode(F.array_distinct(substrings)).alias("suffix")


def _prefix_key(name: str) -> Column:
    return F.substring(name, 1, MIN_FRAGMENT_LENGTH).alias("head")
