"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

import pyarrow.parquet as pq

from pairsift.sources.tables import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "shard",
    "row",
    "target",
    "size",
    "key",
    "label",
    "draw",
    "document",
    "start",
    "language",
    "a.b",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "é😀 x\0y",
    "x" * 3000,
    "ab " * 400,
    "a\vb\fc\rd",
]


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng, num_words, alphabet="abcdefghilmnoprstué"):
    """Return `num_words` random words joined by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randrange(2, 12))) for _ in range(num_words)
    )


def replace_random_words(rng, text, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for idx in rng.sample(range(len(words)), num_edits):
        words[idx] = random_words(rng, 1)
    return " ".join(words)


def make_overlapping_corpus(seed, num_overlapping=60):
    """Return (doc_id, text) rows whose texts share substrings of varying lengths.

    IDs are in random order. The corpus also includes edge cases and one very long text.
    """
    rng = random.Random(seed)
    texts = [random_words(rng, 80)]
    for _ in range(num_overlapping):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        substring = source[start : start + rng.choice([60, 90, 99, 100, 101, 110, 400])]
        texts.append(
            random_words(rng, rng.randrange(30))
            + rng.choice(["", " ", "\n"])
            + substring
            + random_words(rng, rng.randrange(30))
        )
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[3],
        texts[0].replace(" ", " \n"),
        f"{random_words(rng, 40_000)} {texts[0]}",
    ]
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts))


def create_documents_df(spark, rows, partitions=3):
    """Create a documents DataFrame from (doc_id, text[, lang[, source]]) rows, preserving their order."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    chunk_size = -(-len(full_rows) // partitions)
    df = create_small_df(spark, full_rows[:chunk_size], DOCUMENTS_SCHEMA)
    for i in range(1, partitions):
        df = df.union(
            create_small_df(
                spark,
                full_rows[i * chunk_size : (i + 1) * chunk_size],
                DOCUMENTS_SCHEMA,
            )
        )
    return df.coalesce(partitions)


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns))
    )


def flags_to_spans(flags):
    """Return the maximal runs of true flags as half-open (start, end) spans."""
    runs = [
        list(run)
        for flag, run in groupby(range(len(flags)), key=flags.__getitem__)
        if flag
    ]
    return [(run[0], run[-1] + 1) for run in runs]


def id_order(doc_id):
    return float("inf") if doc_id is None else doc_id


def repeated_word_flags(rows, window=13):
    """For each row, flag the words covered by an n-gram that also occurs in a document with a smaller ID."""
    min_id_by_ngram, flags = {}, []
    for doc_id, text in sorted(rows, key=lambda row: id_order(row[0])):
        words = split_words(text)
        for start in range(len(words) - window + 1):
            min_id_by_ngram.setdefault(
                tuple(words[start : start + window]), id_order(doc_id)
            )
    for doc_id, text in rows:
        words = split_words(text)
        flags.append([False] * len(words))
        for start in range(len(words) - window + 1):
            if min_id_by_ngram[tuple(words[start : start + window])] < id_order(doc_id):
                flags[-1][start : start + window] = [True] * window
    return flags


def repeated_byte_flags(rows, length=100):
    """For each row, flag the bytes covered by a `length`-byte substring that also starts earlier, in ID order."""
    seen, flags = set(), {}
    for idx in sorted(range(len(rows)), key=lambda idx: id_order(rows[idx][0])):
        data = (rows[idx][1] or "").encode()
        flags[idx] = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                flags[idx][start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
    return [flags[idx] for idx in range(len(rows))]


def count_shingles(text, width=5):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def expected_cluster_ids(rows, threshold=Fraction(4, 5)):
    """For each row, return the minimum ID in its connected component.

    Two rows are linked when the Jaccard similarity of their shingle multisets is at least `threshold`.
    """
    bags = [count_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    components = [{idx} for idx in range(len(rows))]
    for idx, bag in enumerate(bags):
        for shingle in bag or [()]:
            inverted_index[shingle].append(idx)
    for a, b in {
        pair
        for postings in {tuple(postings) for postings in inverted_index.values()}
        for pair in combinations(postings, 2)
    }:
        if components[a] is not components[b]:
            overlap = sum(
                min(bags[a][shingle], bags[b][shingle])
                for shingle in bags[a].keys() & bags[b].keys()
            )
            if overlap >= threshold * (bags[a].total() + bags[b].total() - overlap):
                merged = components[a] | components[b]
                for idx in merged:
                    components[idx] = merged
    return [
        min((rows[idx][0] for idx in members), key=id_order) for members in components
    ]
