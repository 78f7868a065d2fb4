"""DuckDB reference queries for the trending list analyses."""

from quotemill.plans.records_sql import CLOSES

_DISTINCT_ENTRIES = (
    "(SELECT DISTINCT load_id, id FROM trending_polls WHERE id IS NOT NULL)"
)

# Co-occurrence counts for every pair of coins that appear in the same trending list.
COOCCURRENCE_COUNTS = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS lists FROM {_DISTINCT_ENTRIES})
    SELECT a.id AS id_a, b.id AS id_b, count(*) AS lists_together, a.lists AS lists_a,
           b.lists AS lists_b
    FROM counted a JOIN counted b ON a.load_id = b.load_id AND a.id < b.id GROUP BY ALL"""

TRENDING_FORWARD_RETURNS = f"""
    WITH outings AS (
        SELECT id, extracted_at::DATE AS poll_date, min(rank) AS best_rank, unnest([1, 7]) AS days
        FROM trending_polls WHERE id IS NOT NULL GROUP BY id, poll_date
    ), outcomes AS (
        SELECT best_rank, days, 100 * (later.close_price / today.close_price - 1) AS change
        FROM outings LEFT JOIN {CLOSES} today USING (id, poll_date)
        LEFT JOIN {CLOSES} later
            ON later.id = outings.id AND later.poll_date = outings.poll_date + days
    )
    SELECT best_rank, days::BIGINT AS horizon_days, count(*) AS event_count,
           count(change) AS measured,
           count(*) FILTER (change > 0) AS risers, median(change) AS median_change_pct
    FROM outcomes GROUP BY ALL"""

TRENDING_PAIRS = f"""
    SELECT *, lists_together * (SELECT count(DISTINCT load_id) FROM {_DISTINCT_ENTRIES}) / (lists_a * lists_b)
        AS lift
    FROM ({COOCCURRENCE_COUNTS}) WHERE lists_together >= 2"""

CO_TRENDING_GROUPS = f"""
    WITH RECURSIVE edges AS MATERIALIZED (
        SELECT unnest([id_a, id_b]) AS id, unnest([id_b, id_a]) AS other FROM ({COOCCURRENCE_COUNTS})
        WHERE lists_together >= 3 AND 3 * lists_together >= lists_a + lists_b - lists_together
    ), reach AS (
        SELECT id, id AS reached FROM {_DISTINCT_ENTRIES}
        UNION
        SELECT reach.id, other FROM reach JOIN edges ON edges.id = reached
    )
    SELECT id, min(reached) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM edges WHERE edges.id = reach.id) AS links
    FROM reach GROUP BY id"""
