"""DuckDB reference queries, used to test the corpus jobs that can be expressed in plain SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words
    FROM worded
)"""


def _windows_cte(size: int) -> str:
    """Build the ``windowed`` CTE: each word with the n-gram (``phrase``) starting at it, if any."""
    return f"""
windowed AS (
    SELECT *, if(place + {size - 1} <= n_words, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING
    ), NULL) AS phrase
    FROM placed
)"""


TEXT_COUNTS = rf"""
WITH {_WORDS_CTE}, {_windows_cte(5)},
marked AS (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM windowed),
covered AS (
    SELECT doc_id FROM marked
    QUALIFY bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)
),
lined AS (
    SELECT *, [x FOR x IN string_split(text, chr(10)) IF regexp_matches(x, '[^\x20\x09-\x0D]')]
        AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN (SELECT doc_id, count(*) AS repeated FROM covered GROUP BY ALL) USING (doc_id)
"""

PASSAGE_DEDUP_DIGESTS = f"""
WITH {_WORDS_CTE}, {_windows_cte(13)},
marked AS (
    SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS seen_before
    FROM windowed
),
kept AS (
    FROM marked
    QUALIFY NOT bool_or(seen_before) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING)
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM worded LEFT JOIN (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM kept GROUP BY doc_id
) USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id != q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
