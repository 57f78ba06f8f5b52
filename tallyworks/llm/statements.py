"""DuckDB reference queries for the exact corpus jobs, over a view named `documents`.

They define the expected results without sketches or anchors, and suit small corpora only.
"""

_TEXTS_CTE = """
texts AS (
    SELECT doc_id, coalesce(documents.text, '') AS text, source
    FROM documents
    WHERE doc_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY documents.text, source) = 1
)"""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, generate_subscripts(found, 1) AS place, unnest(found) AS word
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM texts)
)"""

REPEATED_PASSAGE_REPORT_SQL = f"""
WITH {_TEXTS_CTE}, {_WORDS_CTE},
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
),
repeats AS (
    SELECT doc_id, place, word, len(passage) = 20 AND row_number() OVER earliest > 1 AS is_repeat
    FROM windows
    WINDOW earliest AS (PARTITION BY passage ORDER BY doc_id, place)
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM repeats
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE}, {_WORDS_CTE},
lowered AS (
    SELECT * REPLACE (
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
    )
    FROM words
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along) AS shingle
    FROM lowered
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word) OVER along IS NOT NULL
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

_LINES_CTE = r"""
lines AS (
    SELECT *, trim(regexp_replace(
        regexp_replace(lower(line), '[^\p{L}\p{M}\p{N}]+', ' ', 'g'), '[0-9]+', '0', 'g'
    )) AS plain
    FROM (
        SELECT doc_id, source, sha256(text) AS content, unnest(string_split(text, chr(10))) AS line
        FROM texts
    )
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
)"""

QUALITY_VERDICTS_SQL = f"""
WITH RECURSIVE {_TEXTS_CTE}, {_WORDS_CTE}, {_LINES_CTE},
windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS passage
    FROM words
),
repeats AS (
    SELECT *, len(passage) = 5 AND count(*) OVER (PARTITION BY doc_id, passage) > 1 AS is_repeat
    FROM windows
),
marked AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS again
    FROM repeats
),
by_word AS (
    SELECT
        doc_id,
        count(word) AS n_words,
        coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        coalesce(sum(len(regexp_extract_all(word, '[#*$%&|<>]'))), 0)::BIGINT AS n_symbols,
        count(*) FILTER (again) AS n_repeat_words
    FROM texts LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
),
counted AS MATERIALIZED (
    SELECT
        *,
        if(plain = '', 0, count(DISTINCT content) OVER (PARTITION BY source, plain)) AS holders,
        0.01 * count(DISTINCT content) FILTER (plain <> '') OVER (PARTITION BY source) AS allowed
    FROM lines
),
doubtful AS (SELECT DISTINCT doc_id, source FROM counted WHERE holders > 4 AND holders <= allowed),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, source, lower(array_to_string(passage, ' ')) AS shingle
    FROM windows JOIN doubtful USING (doc_id)
    WHERE place = 1 OR len(passage) = 5
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.source IS NOT DISTINCT FROM b.source
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM doubtful
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
),
originals AS (SELECT doc_id, min(reached) AS original FROM reachable GROUP BY doc_id),
judged AS (
    SELECT *, holders > 4 AND (
        holders > allowed OR count(DISTINCT original) OVER (PARTITION BY source, plain) > 4
    ) AS is_boilerplate
    FROM counted LEFT JOIN originals USING (doc_id)
),
by_line AS (
    SELECT
        doc_id,
        count(line) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (is_boilerplate) AS n_removed_lines,
        n_removed_lines > 0 AND sum(if(is_boilerplate, 0, length(plain)))
            < greatest(40, 0.2 * sum(length(plain))) AS depleted
    FROM texts LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND NOT depleted AS kept,
    n_removed_lines, depleted
FROM by_word JOIN by_line USING (doc_id)
"""
