"""A persisted catalogue of deduplicated titles, updated incrementally from list changes and new reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsift.domain.titles import normalise_reviewed_pairs, parse_titles
from pairsift.functions.columns import union_all
from pairsift.functions.text import trimmed
from pairsift.incremental.changes import upsert_if_newer
from pairsift.incremental.index import StoredIndex, to_storage_index
from pairsift.incremental.representatives import StoredRepresentatives, symmetrise_edges
from pairsift.operators.components import to_simple_graph
from pairsift.operators.distance import (
    DEFAULT_SIMILARITY_CONFIG,
    Nearness,
    with_distance_in_batches,
)
from pairsift.operators.similarity import near_pairs
from pairsift.operators.skew import chunked_join
from pairsift.operators.text_index import TextIndex
from pairsift.sources.scratch import (
    materialize,
    materialize_with_count,
    new_scratch_path,
)
from pairsift.sources.store import VersionedStore
from pairsift.sources.tables import SCHEMAS, read_table, create_small_df

CATALOGUE_DIFF_SCHEMA = "title STRING, canonical_before STRING, canonical_after STRING, lines_before BIGINT, lines_after BIGINT"

_ENTRY_KEY = ["entry", "side"]
_VERSION_COLUMNS = ["changed_at", "change_id"]
_PAIR_KEY = ["a", "b"]
_VOTE_KEY = [*_PAIR_KEY, "review_id"]


class TitleCatalogue:
    """Maps each listed title to its canonical title, matching `run_title_catalogue` on the current lists.

    A title's latest change on a side determines its line count there: a removal deletes all its lines,
    and an addition restores them, or creates one if it never had any. Votes are retained while their
    titles are unlisted. The result is unaffected by batch order and duplicate rows.

    An update compares only newly listed titles and newly reviewed pairs, and propagates the changes
    only to the affected titles (see `StoredRepresentatives`).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.store = VersionedStore(spark, folder)
        self._index = StoredIndex(self.store, [])
        self._titles = StoredRepresentatives(self.store)

    def create(
        self,
        lines_df: DataFrame,
        reviews_df: DataFrame | None = None,
        config: Nearness = DEFAULT_SIMILARITY_CONFIG,
    ) -> None:
        """Build the initial catalogue from (file_name, line) rows. The similarity config cannot be changed later."""
        with self.store.first_commit():
            line_counts_df = (
                parse_titles(lines_df, q=config.q)
                .groupBy(_ENTRY_KEY)
                .agg(F.count("*").alias("lines"))
            )
            listed_df = self.store.replace(
                "listed", line_counts_df, _ENTRY_KEY, cluster_by="entry"
            )
            title_index = TextIndex.fitted(
                listed_df, "entry", config, rank=-F.sum("lines")
            )
            similar_pairs_df = to_simple_graph(
                near_pairs(self._index.create(to_storage_index(title_index))), "x", "y"
            )
            self.store.replace(
                "changes",
                self._entry_changes(None),
                _ENTRY_KEY,
                cluster_by="entry",
                expected_rows=0,
            )
            votes_df = self.store.replace(
                "votes", self._votes(reviews_df), _VOTE_KEY, cluster_by="a"
            )
            self._titles.create(
                title_index.texts.withColumnRenamed("text", "node"),
                _resolve_majority_vote(votes_df, similar_pairs_df).filter("present"),
            )

    def apply(
        self, changes_df: DataFrame | None = None, reviews_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge a batch of changes, reviews or both, and return the resulting diff (`CATALOGUE_DIFF_SCHEMA`).

        The diff includes indirectly affected titles. An unlisted title has a null canonical title and 0 lines.
        """
        if self.store.is_empty:
            raise FileNotFoundError(f"{self.store.folder} holds no catalogue")
        with self.store.commit():
            ranks_df, num_rank_changes = materialize_with_count(
                self._merge_changes(changes_df)
            )
            new_votes_df, num_new_votes = self._merge_votes(reviews_df)
            if not num_rank_changes and not num_new_votes:
                return create_small_df(self.store.spark, [], CATALOGUE_DIFF_SCHEMA)
            diff_df = self._titles.update(
                ranks_df, self._affected_links(ranks_df, new_votes_df)
            )
        return diff_df.selectExpr(
            "node AS title",
            "old_representative AS canonical_before",
            "representative AS canonical_after",
            "zeroifnull(-old_rank) AS lines_before",
            "zeroifnull(-rank) AS lines_after",
        )

    def read(self, titles_df: DataFrame | None = None) -> DataFrame:
        """Return (title, canonical, line_count) for all titles, or look up `titles_df.title` without a full scan."""
        keys_df = (
            None
            if titles_df is None
            else titles_df.select(trimmed("title").alias("node")).distinct()
        )
        nodes_df = self._titles.read(keys_df)
        return nodes_df.selectExpr(
            "node AS title", "representative AS canonical", "-rank AS line_count"
        )

    @property
    def _nearness(self) -> Nearness:
        return self._index.scheme.nearness

    def _merge_changes(self, changes_df: DataFrame | None) -> DataFrame:
        """Upsert the changes and return (node, rank, old_rank) for titles whose line count changed.

        The rank is the negated line count, or null if the count is 0.
        """
        upserted_df = upsert_if_newer(
            self.store,
            "changes",
            self._entry_changes(changes_df),
            _ENTRY_KEY,
            _VERSION_COLUMNS,
        )
        keys_df = upserted_df.select("entry")
        listed_df, latest_changes_df = (
            self.store.read(table, near=keys_df).join(keys_df, "entry", "left_semi")
            for table in ("listed", "changes")
        )
        line_count_sql = "CASE present WHEN true THEN coalesce(lines, 1) WHEN false THEN NULL ELSE lines END"
        by_title = listed_df.join(latest_changes_df, _ENTRY_KEY, "full").groupBy(
            F.col("entry").alias("node")
        )
        old_ranks_df = self._titles.read(keys_df.toDF("node")).selectExpr(
            "node", "rank AS old_rank"
        )
        return (
            by_title.agg(F.expr(f"-sum({line_count_sql}) AS rank"))
            .join(old_ranks_df, "node", "left")
            .filter("NOT rank <=> old_rank")
        )

    def _merge_votes(self, reviews_df: DataFrame | None) -> tuple[DataFrame, int]:
        """Insert the votes that are not already stored, and return them with their count."""
        votes_df = self._votes(reviews_df)
        if reviews_df is None:
            return votes_df, 0
        new_votes_df, count = materialize_with_count(
            votes_df.join(self.store.lookup("votes", votes_df), _VOTE_KEY, "left_anti")
        )
        return (
            self.store.merge("votes", new_votes_df, _VOTE_KEY, expected_rows=count)
            if count
            else new_votes_df
        ), count

    def _affected_links(
        self, ranks_df: DataFrame, new_votes_df: DataFrame
    ) -> DataFrame:
        """Return (a, b, present) edges for newly reviewed pairs, and similar or reviewed pairs with a newly listed title."""
        added_or_removed_df = ranks_df.filter("rank IS NULL OR old_rank IS NULL")
        delta_index = self._index.update(
            added_or_removed_df.selectExpr(
                "node AS text", "rank IS NOT NULL AS present"
            )
        )
        added_index = delta_index.map_tables(lambda df: df.filter("present"))
        added_keys_df = added_index.texts.selectExpr("text AS a")
        reactivated_votes_df = chunked_join(
            self.store.read("votes", near=added_keys_df),
            added_keys_df,
            "a",
            "left_semi",
        )

        distances_df = with_distance_in_batches(
            to_simple_graph(new_votes_df, *_PAIR_KEY).toDF("x", "y"), self._nearness.q
        )
        similar_pair_dfs = self._index.near(added_index), distances_df.filter(
            self._nearness.accepts()
        )
        similar_pairs_df = materialize(
            to_simple_graph(
                union_all(df.select("x", "y") for df in similar_pair_dfs), "x", "y"
            )
        )
        pairs_df = materialize(
            to_simple_graph(
                similar_pairs_df.union(reactivated_votes_df.select(_PAIR_KEY)).union(
                    new_votes_df.select(_PAIR_KEY)
                ),
                *_PAIR_KEY,
            )
        )
        return _resolve_majority_vote(
            self.store.read("votes", near=pairs_df).join(
                pairs_df, _PAIR_KEY, "left_semi"
            ),
            similar_pairs_df,
        )

    def _entry_changes(self, changes_df: DataFrame | None) -> DataFrame:
        flagged_df = self._or_empty(changes_df, "title_changes").withColumn(
            "present", F.col("op") != "remove"
        )
        return parse_titles(
            flagged_df, "present", *_VERSION_COLUMNS, q=self._nearness.q
        )

    def _votes(self, reviews_df: DataFrame | None) -> DataFrame:
        """Return (a, b, review_id, is_same) for each review, in both directions of its title pair."""
        pairs_df = normalise_reviewed_pairs(
            self._or_empty(reviews_df, "title_reviews")
        ).dropna()
        valid_df = pairs_df.filter(f"least(length(x), length(y)) >= {self._nearness.q}")
        symmetric_df = symmetrise_edges(
            valid_df.withColumnsRenamed({"x": "a", "y": "b"})
        )
        return symmetric_df.groupBy(_VOTE_KEY).agg(F.min("is_same").alias("is_same"))

    def _or_empty(self, df: DataFrame | None, table_name: str) -> DataFrame:
        return (
            create_small_df(self.store.spark, [], SCHEMAS[table_name])
            if df is None
            else df
        )


def title_catalogue_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the list changes to the stored catalogue and return the titles whose canonical title or line count changed.

    If the catalogue exists from an earlier run, reviews added since then are applied too.
    """
    catalogue = TitleCatalogue(
        spark, output or new_scratch_path(spark, "title-catalogue")
    )
    changes_df, reviews_df = (
        read_table(spark, data_dir, name) for name in ("title_changes", "title_reviews")
    )
    if not catalogue.store.is_empty:
        return catalogue.apply(changes_df, reviews_df)
    catalogue.create(read_table(spark, data_dir, "title_lines"), reviews_df)
    return catalogue.apply(changes_df)


def _resolve_majority_vote(
    votes_df: DataFrame, similar_pairs_df: DataFrame
) -> DataFrame:
    """Return (a, b, present) by majority vote. Similarity counts as half a vote, so it only breaks ties."""
    weights_df = votes_df.filter("a < b").selectExpr(
        *_PAIR_KEY, "if(is_same, 2, -2) AS weight"
    )
    return (
        weights_df.union(similar_pairs_df.selectExpr(*_PAIR_KEY, "1"))
        .groupBy(_PAIR_KEY)
        .agg((F.sum("weight") > 0).alias("present"))
    )
