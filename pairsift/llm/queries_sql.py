"""DuckDB reference SQL for the corpus queries, limited to the columns that DuckDB can compute."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALIZED_WORDS_EXPR = (
    r"regexp_extract_all(lower(text), '[^\x20\x09-\x0D[:punct:]]+')"
)

PASSAGE_DEDUP_SQL = f"""
WITH worded AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS start,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS passage
    FROM worded
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

_SHINGLE_STARTS_EXPR = "range(1, len(words) - width + 2)"
_SHINGLES_EXPR = f"unnest(list_distinct([array_to_string(words[i : i + width - 1], ' ') FOR i IN {_SHINGLE_STARTS_EXPR}]))"

CONTAINED_ITEMS_SQL = f"""
WITH worded AS (
    SELECT DISTINCT item_id, {_NORMALIZED_WORDS_EXPR} AS words, least(len(words), 5) AS width FROM benchmark WHERE len(words) > 0
),
items AS (SELECT item_id, {_SHINGLES_EXPR} AS shingle FROM worded),
texts AS (
    SELECT doc_id, {_SHINGLES_EXPR} AS shingle
    FROM (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents), (SELECT DISTINCT width FROM worded)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM items)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
FROM texts JOIN sized USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING 5 * count(*) >= 4 * item_shingles
"""

# DuckDB has no CRC-32 function, so this query needs an additional `folds` table (doc_id, held_out).
UNIGRAM_BASELINE_SQL = f"""
WITH lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
),
tokens AS (SELECT doc_id, held_out, unnest(list_append({_WORDS_EXPR}, ' ')) AS token FROM lowered JOIN folds USING (doc_id)),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen), 0) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id, held_out
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH plain AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM plain WINDOW equal AS (PARTITION BY text)
"""

DIVERGENCES_AND_DISTINCTIVE_TERMS_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
terms AS (
    SELECT doc_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
),
sources AS (SELECT DISTINCT lang, source FROM docs),
kept AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 1) // sum(count(*) + 1) OVER (PARTITION BY lang) AS q
    FROM terms GROUP BY lang, term HAVING count(DISTINCT doc_id) >= 3
),
shares AS MATERIALIZED (
    SELECT lang, source, term, q, count(doc_id) AS n,
           1 + 1000000000 * (n + 1) // sum(count(doc_id) + 1) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN kept USING (lang) LEFT JOIN terms USING (lang, source, term) GROUP BY lang, source, term, q
),
summands AS (
    SELECT lang, a.source, 'pair' AS part, b.source AS item, 0 AS value
    FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source
    UNION ALL SELECT lang, a.source, 'pair', b.source, (a.p - b.p) * (a.p - b.p) // b.p
    FROM shares a JOIN shares b USING (lang, term) WHERE a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
),
summed AS (SELECT lang, source, part, item, sum(value)::BIGINT AS value FROM summands GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM summed QUALIFY part = 'pair' OR rank <= 200
"""
