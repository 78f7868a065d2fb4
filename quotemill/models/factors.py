"""Latent market factors extracted from the daily returns of all coins."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from quotemill.operators.vectors import gram_matrix
from quotemill.plans.records import build_return_vectors
from quotemill.runtime import create_small_dataframe
from quotemill.sources.tables import read_table

# Factors with an explained share this small are discarded as floating-point noise.
_RELATIVE_TOLERANCE = 1e-13


def market_factors(
    polls: DataFrame, num_factors: int = 3, min_returns: int = 20
) -> DataFrame:
    """Return the leading right singular vectors of the coins-by-days return matrix.

    Missing returns are treated as zero and the data is not centred. Spark computes the days-by-days
    Gram matrix, whose eigenvectors are the factors. Each factor's sign is chosen so that its
    largest-magnitude loading is positive.
    """
    days, gram = gram_matrix(
        build_return_vectors(polls).filter(size("vector") >= min_returns)
    )
    dates = [date(1970, 1, 1) + timedelta(days=day) for day in days.tolist()]
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    rows = []
    for factor_no, k in enumerate(np.argsort(-eigenvalues)[:num_factors], 1):
        if eigenvalues[k] > _RELATIVE_TOLERANCE * gram.trace():
            share = eigenvalues[k] / gram.trace()
            loadings = eigenvectors[:, k] * np.sign(max(eigenvectors[:, k], key=abs))
            rows += [
                (factor_no, day, loading, share)
                for day, loading in zip(dates, loadings)
            ]
    schema = "factor_no bigint, poll_date date, loading double, explained_share double"
    return create_small_dataframe(polls.sparkSession, rows, schema)


def run_market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `market_factors` on the tables in ``data_dir``."""
    return market_factors(read_table(spark, data_dir, "market_polls"))
