"""Reference SQL (DuckDB) for the final per-file line counts of the review ingestion stream."""

from __future__ import annotations

from reelmood.plans.deliveries_sql import CLASSIFIED_LINES

STREAM_INGEST_REVIEW_FILES = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict = 'bad') AS n_bad, count(*) FILTER (verdict = 'good') AS n_good
FROM ({CLASSIFIED_LINES}) GROUP BY file_name
"""
