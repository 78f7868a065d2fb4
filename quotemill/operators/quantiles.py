"""Exact interpolated quantiles, computed without collecting a group's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
instead assigns values to logarithmic buckets (``band`` in the SQL), each subdivided into bins
(``strip``). The first pass counts values per bucket to find the buckets containing the target
ranks, and the second counts each distinct value in those buckets only. The search is narrowed to
bins in the same way, and only the target bins are sorted.

There are about three million buckets, two million bins per bucket and at most five million doubles
per bin. This bounds the size of each task's sort regardless of the data distribution.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

_BINS_PER_LOG_UNIT = 2**31
_BINS_PER_BUCKET = 2**21
# The logarithm of the smallest positive double is above -745, so this keeps magnitudes positive.
_LOG_SHIFT = 746


def _bin_index_sql(value_col: str) -> str:
    magnitude = f"ceil((ln(abs({value_col})) + {_LOG_SHIFT}) * {_BINS_PER_LOG_UNIT})"
    return f"coalesce(bigint(signum({value_col})) * {magnitude}, 0)"


def _interpolation_sql(rank: str) -> str:
    lower = f"min(value) FILTER (WHERE reached > floor({rank}))"
    upper = f"min(value) FILTER (WHERE reached > ceil({rank}))"
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"


def _bucketed_values_sql(relation: str, columns: Sequence[str], value_col: str) -> str:
    select_list = ", ".join([*columns, f"{value_col} AS value"])
    return f"""
        SELECT {select_list}, {_bin_index_sql(value_col)} div {_BINS_PER_BUCKET} AS band
        FROM {relation} WHERE {value_col} IS NOT NULL"""


def _quantile_selection_sql(
    bucketed_sql: str,
    counts_sql: str,
    join_clause: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
    few_groups: bool,
) -> str:
    """Build the query that computes quantiles from the values in ``bucketed_sql``.

    ``counts_sql`` returns the row count ``n`` for each group and bucket. ``join_clause`` joins each
    value to the buckets of its groups.
    """
    keys = "".join(f"{name}, " for name in group_cols)
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    target_ranks = {name: f"{q}D * (total - 1)" for name, q in quantiles.items()}
    contains_target_rank = " OR ".join(
        f"(reached - n <= ceil({rank}) AND floor({rank}) < reached)"
        for rank in target_ranks.values()
    )
    quantile_exprs = ", ".join(
        f"{_interpolation_sql(rank)} AS {name}" for name, rank in target_ranks.items()
    )
    hint = "/*+ BROADCAST(wanted) */" if few_groups or not group_cols else ""
    return f"""
        WITH banded AS ({bucketed_sql}), bands AS (
            SELECT {keys}band, n, sum(n) OVER ({partition_clause}) AS total,
                   sum(n) OVER ({partition_clause} ORDER BY band) AS reached
            FROM ({counts_sql})
        ), tallies AS (
            SELECT {hint} {keys}band, {_bin_index_sql("value")} AS strip, value, count(*) AS copies,
                   reached - n AS below_band, total AS group_total
            FROM banded JOIN (SELECT * FROM bands WHERE {contains_target_rank}) wanted {join_clause}
            GROUP BY {keys}band, value, reached, n, total
        ), strips AS (
            SELECT {keys}strip, sum(copies) AS n, max(group_total) AS total,
                   max(below_band) + sum(sum(copies)) OVER (PARTITION BY {keys}band ORDER BY strip)
                       AS reached
            FROM tallies GROUP BY {keys}band, strip
        ), ranked AS (
            SELECT {hint} {keys}value, total,
                   reached - n + sum(copies) OVER (PARTITION BY {keys}strip ORDER BY value)
                       AS reached
            FROM tallies JOIN (SELECT * FROM strips WHERE {contains_target_rank}) wanted
                USING ({keys}strip)
        )
        SELECT {keys}{quantile_exprs} FROM ranked GROUP BY ALL"""


def exact_quantiles_sql(
    relation: str,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    few_groups: bool = False,
) -> str:
    """Build a single SQL query for `exact_quantiles` over ``relation``, for use in views."""
    bucket_key = ", ".join([*group_cols, "band"])
    counts_sql = f"SELECT {bucket_key}, count(*) AS n FROM banded GROUP BY {bucket_key}"
    bucketed_sql = _bucketed_values_sql(relation, group_cols, value_col)
    return _quantile_selection_sql(
        bucketed_sql,
        counts_sql,
        f"USING ({bucket_key})",
        group_cols,
        quantiles,
        few_groups,
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    few_groups: bool = False,
) -> DataFrame:
    """Compute the named ``quantiles`` of ``value_col`` for each group with non-null values.

    Quantile q is linearly interpolated at rank q * (n - 1) of the n sorted non-null values. Group
    columns must not be null. Set ``few_groups`` only if the number of groups is bounded, as with
    dates or labels: it broadcasts each group's target buckets and bins to avoid shuffling ``df``.
    """
    query = exact_quantiles_sql("{rows}", group_cols, value_col, quantiles, few_groups)
    return df.sparkSession.sql(query, rows=df)


def exact_quantiles_over_intervals(
    intervals_df: DataFrame,
    start_col: str,
    end_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute `exact_quantiles` for each ``step`` over the values that are valid at that step.

    Each value is valid from ``start_col`` to ``end_col`` inclusive. Steps are integers from a
    bounded range, such as days. Bucket counts are derived from the interval endpoints, so only
    values in the target buckets are expanded to one row per step.
    """
    endpoints_expr = (
        f"stack(2, bigint({start_col}), 1, bigint({end_col}) + 1, -1) AS (edge, delta)"
    )
    window_spec = "PARTITION BY band ORDER BY edge"
    counts_sql = f"""
        SELECT explode(sequence(edge, next_edge - 1)) AS step, band, n
        FROM (
            SELECT band, edge, lead(edge) OVER ({window_spec}) AS next_edge,
                   sum(sum(delta)) OVER ({window_spec}) AS n
            FROM (SELECT band, {endpoints_expr} FROM banded) GROUP BY band, edge
        )
        WHERE n > 0"""
    bucketed_sql = _bucketed_values_sql("{spans}", [start_col, end_col], value_col)
    join_clause = f"USING (band) WHERE step BETWEEN {start_col} AND {end_col}"
    query = _quantile_selection_sql(
        bucketed_sql, counts_sql, join_clause, ["step"], quantiles, few_groups=True
    )
    return intervals_df.sparkSession.sql(query, spans=intervals_df)
