"""DuckDB SQL versions of the exact reports in :mod:`poiledger.llm.queries`, comparing words rather than word hashes."""

from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_DELIMITED_WORD = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(text_expr: str, pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') AS words"


def _windows(subquery: str) -> str:
    """Build SQL for the ``start`` and ``phrase`` of each sliding window of ``length`` ``words`` in ``subquery``."""
    return f"""
        SELECT * EXCLUDE (word, size), string_agg(word, ' ') OVER (
            PARTITION BY serial ORDER BY start ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING
        ) AS phrase
        FROM (
            SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(size)) AS start
            FROM (SELECT *, len(words) AS size, row_number() OVER () AS serial FROM ({subquery}))
        )
        QUALIFY start + length <= size"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_words(_LOWERCASE_TEXT, _WHITESPACE_DELIMITED_WORD)} FROM documents),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_windows("SELECT *, least(4, len(words)) AS length FROM texts")})),
sizes AS (SELECT doc_id, count(phrase) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (phrase) GROUP BY ALL
),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
),
reach AS (SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_words(_LOWERCASE_TEXT, _ALPHANUMERIC_WORD)} FROM documents),
items AS (SELECT item_id::varchar AS item, {_words(_LOWERCASE_TEXT, _ALPHANUMERIC_WORD)} FROM benchmark),
wanted AS ({_windows("SELECT *, least(10, len(words)) AS length FROM items")}),
seen AS ({_windows("FROM texts, (SELECT DISTINCT length FROM wanted)")}),
hits AS (
    SELECT doc_id, item, unnest(range(seen.start, seen.start + seen.length)) AS word
    FROM seen JOIN wanted USING (phrase)
),
found AS (SELECT doc_id, count(DISTINCT word) AS hit, list_sort(list(DISTINCT item)) AS ids FROM hits GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(list_count(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_words("text", _WHITESPACE_DELIMITED_WORD)} FROM documents),
repeats AS (
    FROM ({_windows("SELECT *, 35 AS length FROM texts")}) QUALIFY count(*) OVER (PARTITION BY phrase) > 1
),
removed AS (SELECT doc_id, unnest(range(start, start + length)) AS place FROM repeats),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY ALL
),
cut AS (SELECT *, len(words) - coalesce(n_kept, 0) AS n_removed FROM texts LEFT JOIN kept USING (doc_id)),
levels AS (SELECT doc_id, words, 35 << range AS length FROM cut, range(31) WHERE length <= n_removed),
longest AS (
    SELECT doc_id, max(length) AS length
    FROM (SELECT doc_id, length FROM ({_windows("FROM levels")}) QUALIFY count(*) OVER (PARTITION BY md5(phrase)) > 1)
    GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, n_removed, sha256(coalesce(rest, '')) AS kept_sha256,
    coalesce(length, 0) AS longest_repeat
FROM cut LEFT JOIN longest USING (doc_id)"""
