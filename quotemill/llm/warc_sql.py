"""DuckDB reference query for the expected contents of a WARC archive of all pages."""

ARCHIVED_PAGES = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload FROM pages
    ), ranked AS (
        SELECT *, first_value(page_id) OVER by_id AS first_id,
               strlen(payload) >= 100 AND row_number() OVER by_id > 1 AS is_revisit
        FROM payloads WINDOW by_id AS (PARTITION BY payload ORDER BY page_id NULLS LAST)
    )
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(is_revisit, 'revisit', 'response') AS record_type,
           if(is_revisit, first_id, NULL) AS refers_to
    FROM ranked"""
