"""Measure vocabulary divergence between the sources of each language and find their distinctive terms.

The divergence of one source from another is a sum over all terms of a value that depends only on
the term's count in each source, so it is enough to know how many terms have each pair of counts. Each
source has one bitset of term ids per count, and the popcount of the AND of two bitsets gives that number.
Terms missing from a source are in none of its bitsets and are counted by complement.

Bitsets are stored sparsely as rows of non-zero 64-bit words. Terms with similar frequencies get
adjacent ids, so each word covers few distinct counts. Sources are joined on the word index, which evenly
distributes even the largest source. All arithmetic is integer, so results do not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairsift.llm.term_counts import count_terms
from pairsift.operators.joins import lookup_join
from pairsift.operators.skew import many_to_many_join
from pairsift.session import choose_task_count
from pairsift.sources.scratch import (
    materialize,
    materialize_with_count,
    releasing_shuffles,
)

# Probabilities are fixed-point integers in units of 1e-9. Their squares, and hence all divergences, fit in 64 bits.
SCALE = 10**9

_GROUP_KEY = ["lang", "source"]
_LEAST_SHARD_ROWS = 500_000
_MOST_SHARD_ROWS = 4_000_000


@dataclass(frozen=True)
class SourceProfiles:
    """The smoothed term distribution of each source within its language.

    `groups` has one row (lang, source, terms, mass, lang_mass) per observed language and source. `terms`
    is the language's vocabulary size, and the masses are the add-one smoothed occurrence totals of the
    source and the language. `counts` has one row (lang, source, term, term_id, occurrences, in_lang) per
    vocabulary term that occurs in a source.
    """

    groups: DataFrame
    counts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, min_documents: int = 3) -> SourceProfiles:
        """Build profiles from (text, lang, source) rows, using terms in at least `min_documents` documents of a language."""
        key_columns = (
            F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
                name
            )
            for name in _GROUP_KEY
        )
        docs = docs.select(*key_columns, "text")
        with releasing_shuffles(docs.sparkSession):
            term_counts, num_rows = materialize_with_count(
                count_terms(docs, _GROUP_KEY)
            )
            num_shards = choose_task_count(
                docs.sparkSession, num_rows, _LEAST_SHARD_ROWS, _MOST_SHARD_ROWS
            )
            vocabulary = materialize(
                _build_vocabulary(term_counts, min_documents, num_shards)
            )
            counts = materialize(
                term_counts.drop("documents").join(
                    vocabulary.hint("merge"), ["term", "lang"]
                )
            )

        sizes = docs.select(*_GROUP_KEY, F.lit(0).alias("size")).union(
            counts.select(*_GROUP_KEY, "occurrences")
        )
        lang_totals = vocabulary.groupBy("lang").agg(
            F.count("*").alias("terms"), F.sum("in_lang").alias("lang_size")
        )
        groups = (
            sizes.groupBy(_GROUP_KEY)
            .agg(F.sum("size").alias("size"))
            .join(lang_totals, "lang", "left")
            .fillna(0)
        )
        mass_exprs = "size + terms AS mass", "lang_size + terms AS lang_mass"
        return cls(
            materialize(groups.selectExpr(*_GROUP_KEY, "terms", *mass_exprs)), counts
        )

    def bitmaps(self) -> DataFrame:
        """Return (lang, source, occurrences, word, bits), where bit b is set if term `64 * word + b` has that count."""
        word = F.shiftright("term_id", 6).alias("word")
        bits = F.expr("bit_or(shiftleft(1L, int(term_id & 63)))")
        return self.counts.groupBy(*_GROUP_KEY, "occurrences", word).agg(
            bits.alias("bits")
        )

    def divergences(self) -> DataFrame:
        """Return (lang, source, item, value, rank) with the chi-square divergence of each source from every other.

        The sum starts by assuming every term is missing from `item`. It is then corrected for the terms
        present in `item`, assuming they are missing from `source`, and finally for the terms present in both.
        """
        bitmaps = materialize(self.bitmaps())
        shared_terms_expr = "bit_count(bits & other_bits)"
        words = self._with_shares(bitmaps).select(
            *_GROUP_KEY, "word", "bits", "share", "unseen"
        )
        joint = _stack_both_directions(
            _join_source_pairs(words, words.hint("merge"), ["word", "lang"]).filter(
                "(bits & other_bits) <> 0 AND source < item"
            ),
            f"{shared_terms_expr} * {_joint_correction_sql('', 'other_')}",
            f"{shared_terms_expr} * {_joint_correction_sql('other_', '')}",
        )
        unseen_probs = self.groups.selectExpr(
            *_GROUP_KEY, f"{_smoothed_probability_sql('0L', 'mass')} AS unseen"
        )
        marginal = _stack_both_directions(
            _join_source_pairs(self._levels(bitmaps), unseen_probs, ["lang"]).filter(
                "source <> item"
            ),
            f"members * {_chi_square_term_sql('share', 'other_unseen')}",
            f"members * ({_chi_square_term_sql('other_unseen', 'share')} - {_chi_square_term_sql('other_unseen', 'unseen')})",
        )
        return _add_rank(
            joint.union(marginal)
            .groupBy(*_GROUP_KEY, "item")
            .agg(F.sum("value").alias("value"))
        )

    def telling_terms(self, top: int) -> DataFrame:
        """Return (lang, source, item, value, rank) for each source's most overrepresented terms within its language."""
        probabilities = self._with_shares(self.counts).withColumn(
            "usual", F.expr(_smoothed_probability_sql("in_lang", "lang_mass"))
        )
        overrepresented = probabilities.filter("share > usual")
        scored = overrepresented.selectExpr(
            *_GROUP_KEY,
            "term AS item",
            f"{_chi_square_term_sql('share', 'usual')} AS value",
        )
        return _add_rank(scored).filter(F.col("rank") <= top)

    def _levels(self, bitmaps: DataFrame) -> DataFrame:
        """Count the terms (`members`) per source and occurrence count. Zero-count terms are derived by complement."""
        observed = bitmaps.groupBy(*_GROUP_KEY, "occurrences").agg(
            F.sum(F.bit_count("bits")).alias("members")
        )
        deltas = observed.selectExpr(
            *_GROUP_KEY,
            "stack(2, occurrences, members, 0L, -members) AS (occurrences, members)",
        )
        grouped = deltas.union(
            self.groups.selectExpr(*_GROUP_KEY, "0L", "terms")
        ).groupBy(*_GROUP_KEY, "occurrences")
        histogram = self._with_shares(grouped.agg(F.sum("members").alias("members")))
        return materialize(histogram.select(*_GROUP_KEY, "members", "share", "unseen"))

    def _with_shares(self, rows: DataFrame) -> DataFrame:
        """Add the source's smoothed probabilities for a term with the row's `occurrences` (`share`) and none (`unseen`)."""
        probabilities = {
            "share": F.expr(_smoothed_probability_sql("occurrences", "mass")),
            "unseen": F.expr(_smoothed_probability_sql("0L", "mass")),
        }
        return lookup_join(rows, self.groups, _GROUP_KEY).withColumns(probabilities)


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return (lang, source, part, item, value, rank) with each source's divergences (`pair`) and distinctive terms (`term`).

    Ranks start at 1 within each source and part, ordered by value descending, then by item. Texts are
    never truncated. A null text, language or source is treated as an empty string, duplicate rows count
    separately, and other columns are ignored. Sources with no terms are included, and a language with no
    terms has divergences of 0. A language with a single source produces no rows, nor does empty input.
    """
    profiles = SourceProfiles.of(docs, min_documents)
    pairs = profiles.divergences()
    terms = profiles.telling_terms(top_terms)
    report = pairs.withColumn("part", F.lit("pair")).union(
        terms.withColumn("part", F.lit("term"))
    )
    return report.select(*_GROUP_KEY, "part", "item", "value", "rank")


def _build_vocabulary(
    counts: DataFrame, min_documents: int, num_shards: int
) -> DataFrame:
    """Return (lang, term, in_lang, term_id), with consecutive ids by descending frequency per language and hash shard."""
    totals = counts.groupBy("lang", "term").agg(
        F.sum("occurrences").alias("in_lang"), F.sum("documents").alias("held")
    )
    frequent_terms = totals.filter(F.col("held") >= min_documents).withColumn(
        "shard", F.pmod(F.xxhash64("term"), F.lit(num_shards))
    )
    shard_offset = (
        F.row_number().over(
            Window.partitionBy("shard", "lang").orderBy(F.desc("in_lang"), "term")
        )
        - 1
    )
    return frequent_terms.select(
        "lang",
        "term",
        "in_lang",
        (F.shiftleft("shard", 32) + shard_offset).alias("term_id"),
    )


def _join_source_pairs(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Join two per-source tables, renaming the right `source` to `item` and prefixing its remaining non-key columns with `other_`."""
    renames = {name: f"other_{name}" for name in right.columns if name not in on} | {
        "source": "item"
    }
    return many_to_many_join(left, right.withColumnsRenamed(renames), on)


def _stack_both_directions(
    pairs: DataFrame, forward_expr: str, backward_expr: str
) -> DataFrame:
    stack_expr = f"stack(2, source, item, {forward_expr}, item, source, {backward_expr}) AS (source, item, value)"
    return pairs.selectExpr("lang", stack_expr)


def _add_rank(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(_GROUP_KEY).orderBy(F.desc("value"), "item")
        ),
    )


def _smoothed_probability_sql(count: str, mass: str) -> str:
    """Build SQL for an add-one smoothed probability of at least 1e-9. Large counts use DECIMAL to avoid overflow."""
    bigint_expr, decimal_expr = (
        f"({n} + 1) * {SCALE} div greatest({mass}, 1)"
        for n in (count, f"cast({count} AS DECIMAL(19))")
    )
    return f"1 + if({count} < {2**63 // SCALE}, {bigint_expr}, {decimal_expr})"


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _joint_correction_sql(p_prefix: str, q_prefix: str) -> str:
    """Build SQL for the inclusion-exclusion correction for a term that occurs in both sources."""
    both, p_only, q_only, neither = (
        _chi_square_term_sql(p_prefix + p, q_prefix + q)
        for p in ("share", "unseen")
        for q in ("share", "unseen")
    )
    return f"({both} - {p_only} - {q_only} + {neither})"
