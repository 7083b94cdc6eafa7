"""DuckDB SQL for the corpus query columns that do not depend on a trained model."""

import string

_LOWER_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_TOKEN_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

QUALITY_COUNTS = f"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), {_WHITESPACE_TOKEN_PATTERN}) AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, {_WHITESPACE_TOKEN_PATTERN})] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, unnest([{{place: p, triple: words[p:p + 2]}} FOR p IN range(1, len(words) - 1)],
        max_depth := 2)
    FROM split
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * coalesce(n_repeat_words, 0) > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words,
        least(len(words), 10) AS size
    FROM benchmark
), windows AS (
    SELECT item_id, size,
        unnest([words[p:p + size - 1] FOR p IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, {_ALPHANUMERIC_TOKEN_PATTERN}) AS words FROM documents
), passages AS (
    SELECT doc_id, unnest(
        [{{place: p, passage: words[p:p + size - 1]}} FOR p IN range(1, len(words) - size + 2)],
        max_depth := 2)
    FROM split, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

# Score each document under a word-frequency model fitted on the whole corpus.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all({_LOWER_TEXT}, {_WHITESPACE_TOKEN_PATTERN}) || ['']) AS token
    FROM documents
), vocabulary AS (
    SELECT token, count(*) AS times FROM tokens GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(times) AS n_known,
    sum(log10((times + 0.5) / (SELECT sum(times) + 0.5 * (count(*) + 1) FROM vocabulary)))
        AS base_score
FROM tokens JOIN vocabulary USING (token) GROUP BY doc_id
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, ruling) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
        ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), located AS (
    SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text, {_LOWER_TEXT} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(ruling, 'allow') AS verdict
FROM located LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
