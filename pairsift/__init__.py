"""Filtered key joins, membership filters and exact string-similarity joins on PySpark."""

from pairsift.operators.components import connected_components
from pairsift.operators.distance import Nearness, with_distance
from pairsift.operators.fragments import FragmentIndex
from pairsift.operators.joins import filtered_join, lookup_join
from pairsift.operators.keys import keep_first, keep_last, require_unique
from pairsift.operators.matching import greedy_matching
from pairsift.operators.prime_filter import FilterSet, PrimeFilter
from pairsift.operators.representatives import greedy_representatives
from pairsift.operators.screening import Screening, screened_join
from pairsift.operators.similarity import similarity_join, similarity_self_join
from pairsift.operators.sized_filter import GroupFilters, SizedFilter
from pairsift.operators.skew import chunked_join, many_to_many_join
from pairsift.operators.timelines import Timeline
from pairsift.session import build_session
from pairsift.sources.archive import DayArchive

__all__ = [
    "DayArchive",
    "FilterSet",
    "FragmentIndex",
    "GroupFilters",
    "Nearness",
    "PrimeFilter",
    "Screening",
    "SizedFilter",
    "Timeline",
    "build_session",
    "chunked_join",
    "connected_components",
    "filtered_join",
    "greedy_matching",
    "greedy_representatives",
    "keep_first",
    "keep_last",
    "lookup_join",
    "many_to_many_join",
    "require_unique",
    "screened_join",
    "similarity_join",
    "similarity_self_join",
    "with_distance",
]
