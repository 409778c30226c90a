"""Reference SQL (DuckDB) for review file ingestion."""

from __future__ import annotations

CLASSIFIED_LINES = r"""
SELECT *, CASE
    WHEN line_no = 1 OR content = '' THEN 'skipped'
    WHEN len(fields) <> if(split = 'labeled', 3, 2) OR fields[1] = '' THEN 'bad'
    WHEN split = 'labeled' AND fields[2] NOT IN ('0', '1') THEN 'bad'
    ELSE 'good' END AS verdict
FROM (
    SELECT DISTINCT file_name, line_no, split_part(file_name, '/', 1) AS split,
           regexp_replace(line, '\r$', '') AS content, string_split(content, chr(9)) AS fields
    FROM review_lines)
"""

INGEST_REVIEW_FILES = f"""
SELECT split, fields[1] AS id, if(split = 'labeled', try_cast(fields[2] AS INT), NULL) AS sentiment,
       nullif(fields[-1], '') AS review, file_name, line_no
FROM ({CLASSIFIED_LINES}) WHERE verdict = 'good'
QUALIFY row_number() OVER (PARTITION BY split, id ORDER BY file_name DESC, line_no DESC) = 1
"""

DELIVERED_LABELED_REVIEWS = f"""
SELECT id, sentiment, review FROM ({INGEST_REVIEW_FILES}) WHERE split = 'labeled'
"""

PREVIEW_REVIEW_FILES = f"""
WITH judged AS ({CLASSIFIED_LINES}),
shapes AS (
    SELECT split, count(*) FILTER (verdict = 'good') AS n_rows,
           if(split = 'labeled', 3, 2) AS n_columns,
           count(*) FILTER (verdict = 'good' AND fields[-1] = '') AS n_null_reviews,
           count(*) FILTER (verdict = 'bad') AS n_bad
    FROM judged GROUP BY split),
heads AS (
    SELECT split, fields, row_number() OVER (PARTITION BY split ORDER BY file_name, line_no) AS n
    FROM judged WHERE verdict = 'good' QUALIFY n <= 5)
SELECT split, coalesce(n, 0)::INT AS position, fields[1] AS id,
       if(split = 'labeled', try_cast(fields[2] AS INT), NULL) AS sentiment,
       nullif(fields[-1], '') AS review, n_rows, n_columns, n_null_reviews, n_bad
FROM shapes LEFT JOIN heads USING (split)
"""
