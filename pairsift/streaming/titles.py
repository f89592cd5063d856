"""Streaming similarity joins. Title signatures are computed once and stored, not recomputed per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pairsift.domain.titles import (
    pairs_to_matches,
    swap_index_sides,
    parse_titles,
    split_by_side,
)
from pairsift.functions.text import trimmed
from pairsift.incremental.index import StoredIndex
from pairsift.incremental.titles import TitleMatches
from pairsift.operators.distance import DEFAULT_SIMILARITY_CONFIG
from pairsift.operators.signatures import CoveringScheme
from pairsift.operators.similarity import near_pairs, nearest_partner
from pairsift.operators.skew import chunked_join
from pairsift.operators.text_index import TextIndex
from pairsift.sources.scratch import materialize, new_scratch_path, scratch_scope
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import read_table, stream_table
from pairsift.streaming.batches import BatchTable, start_batches

# The final size of a growing list is unknown; this depth suits hundreds of millions of titles.
# An existing stream keeps the scheme it was first started with.
GROWING_LIST_SCHEME = CoveringScheme(DEFAULT_SIMILARITY_CONFIG, depth=3)


class SearchMatcher:
    """Matches each incoming search to the nearest title in a static list, if one is within the distance threshold."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.answers = BatchTable(
            spark,
            f"{folder}/answers",
            "search_id BIGINT, title STRING, distance DOUBLE",
        )

    def start(
        self, searches: DataFrame, titles: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of (search_id, phrase) and a static table with titles in column `entry`."""
        title_index = TextIndex.fitted(titles, "entry", DEFAULT_SIMILARITY_CONFIG)
        title_index = title_index.with_signatures(materialize(title_index.signatures()))

        def match_batch(batch_df: DataFrame, batch_id: int) -> None:
            best_matches = nearest_partner(
                near_pairs(TextIndex.of(batch_df, "x", title_index.scheme), title_index)
            )
            results_df = chunked_join(batch_df, best_matches, "x", "left")
            self.answers.append(
                results_df.selectExpr("search_id", "y AS title", "distance"), batch_id
            )

        phrases = searches.select("search_id", trimmed("phrase").alias("x"))
        return start_batches(phrases, self.folder, match_batch, interval)

    def read(self) -> DataFrame:
        """Return (search_id, title, distance) for every search so far; title and distance are null if unmatched."""
        return self.answers.read()


class GrowingTitleMatcher:
    """Matches two append-only title lists, publishing each pair once both of its titles have arrived."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scheme: CoveringScheme = GROWING_LIST_SCHEME,
    ) -> None:
        self.folder = folder
        self.scheme = scheme
        self.titles = StoredIndex(VersionedStore(spark, f"{folder}/index"), ["side"])
        self.pairs = BatchTable(
            spark, f"{folder}/pairs", "x STRING, y STRING, distance DOUBLE"
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of title changes, ignoring removals and duplicate additions.

        The stored index tracks the titles seen so far, so the stream is stateless.
        """
        added_titles = parse_titles(changes.filter("op <> 'remove'")).withColumnRenamed(
            "entry", "text"
        )
        return start_batches(added_titles, self.folder, self._match, interval)

    def read(self) -> DataFrame:
        """Return (x, y, distance) for the pairs published so far."""
        return self.pairs.read()

    def _match(self, added_titles: DataFrame, batch_id: int) -> None:
        """Index and match new titles. Pairs are published before the index commits, so a replay loses neither."""
        with self.titles.store.commit():
            if self.titles.store.is_empty:
                new_titles_index = self.titles.create(
                    TextIndex.of(added_titles, "text", self.scheme, ["side"])
                )
            else:
                new_titles_index = self.titles.update(
                    self.titles.missing(added_titles).withColumn("present", F.lit(True))
                )
            self.pairs.append(
                pairs_to_matches(
                    self.titles.near(swap_index_sides(new_titles_index))
                ).distinct(),
                batch_id,
            )


class LiveTitleMatches:
    """Maintains the matches between two title lists as titles are added and removed."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def start(
        self, changes: DataFrame, lines: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of title changes. The initial snapshot, `lines`, is read only on the first run.

        Each title is stored with its latest change, and removed titles are kept as tombstones. A stale change
        that arrives late therefore has no effect, replaying a batch is idempotent, and the stream is stateless.
        """
        matches = self._matches()
        if matches.store.is_empty:
            with scratch_scope(self.spark):
                matches.create(lines)
        return start_batches(
            changes, self.folder, lambda batch_df, _: matches.apply(batch_df), interval
        )

    def read(self) -> DataFrame:
        """Return (x, y, distance) as of the last batch, even if another process runs the stream."""
        return self._matches().read()

    def _matches(self) -> TitleMatches:
        return TitleMatches(self.spark, f"{self.folder}/matches")


def stream_search_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each available search to the nearest title in the second list."""
    _, y_titles = split_by_side(
        parse_titles(read_table(spark, data_dir, "title_lines"))
    )
    job = SearchMatcher(spark, output or new_scratch_path(spark, "search-answers"))
    job.start(
        stream_table(spark, data_dir, "title_searches"), y_titles
    ).awaitTermination()
    return job.read()


def stream_title_match(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all available title additions to two initially empty lists and return their matches."""
    job = GrowingTitleMatcher(spark, output or new_scratch_path(spark, "growing-lists"))
    job.start(stream_table(spark, data_dir, "title_changes")).awaitTermination()
    return job.read()


def stream_title_match_retractions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all available changes to the two lists and return their matches, retracting those of removed titles."""
    job = LiveTitleMatches(spark, output or new_scratch_path(spark, "live-matches"))
    changes = stream_table(spark, data_dir, "title_changes")
    lines = read_table(spark, data_dir, "title_lines")
    job.start(changes, lines).awaitTermination()
    return job.read()
