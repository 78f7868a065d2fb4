"""DuckDB reference query for benchmark contamination, written as a join on word n-grams."""

BENCHMARK_OVERLAP = r"""
    WITH texts AS (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    ), split AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, item, regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ), places AS (
        SELECT row_no, item, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM split
    ), runs AS (
        SELECT row_no, item, place, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM places
    ), windows AS (
        SELECT item, run FROM runs WHERE item IS NOT NULL AND (len(run) = 10 OR place = 1)
    ), probes AS (
        SELECT row_no, place, run, unnest((SELECT list(DISTINCT len(run)) FROM windows)) AS size
        FROM runs WHERE item IS NULL
    ), hits AS (
        SELECT row_no, item, unnest(range(place, place + len(windows.run))) AS place
        FROM probes JOIN windows ON probes.run[1:size] = windows.run
    ), tallies AS (
        SELECT row_no, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items
        FROM hits GROUP BY row_no
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           items IS NOT NULL AS contaminated
    FROM split LEFT JOIN tallies USING (row_no) WHERE item IS NULL"""
