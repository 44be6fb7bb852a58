"""DuckDB reference queries used by the tests, covering the results of `queries` that can be expressed in SQL."""

_WITH_WORDS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
)"""


def _windows(width: int) -> str:
    return f"""(
        SELECT doc_id, unnest(generate_series(1, len(words) - {width - 1})) AS start,
               unnest([array_to_string(words[i : i + {width - 1}], ' ') FOR i IN range(1, len(words) - {width - 2})])
                   AS passage
        FROM texts
    )"""


TEXT_STATISTICS = rf"""{_WITH_WORDS},
repeated AS (
    SELECT doc_id, count(DISTINCT start + shift) AS covered
    FROM (FROM {_windows(3)} QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(3) shifts(shift)
    GROUP BY doc_id
),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeated USING (doc_id)
"""

REPEATS_REMOVED = f"""{_WITH_WORDS},
removed AS (
    SELECT DISTINCT doc_id, start + shift AS place
    FROM (FROM {_windows(13)} QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)), range(13) shifts(shift)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i : i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""
