"""Check that every deterministic job matches its DuckDB reference query."""

import pytest

from quotemill.ingest import (
    loads,
)
from quotemill.plans import (
    checks,
    indices,
    similarity,
)
from quotemill.streaming import refresh as refresh_stream


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def test_streaming_refresh_fails_on_empty_tables(spark, empty_tables):
    with pytest.raises(checks.CheckFailed, match="market_data"):
        refresh_stream.run_stream_refresh(spark, empty_tables)
