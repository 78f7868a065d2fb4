"""A stream ends in the batch result, however rows are ordered, batched, repeated or interrupted."""

import itertools
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from quotemill.ingest.warehouse import Warehouse
from quotemill.plans.checks import CheckFailed
from quotemill.schemas import CHANGE_24H, MARKETS_ENDPOINT, TABLES
from quotemill.sinks.keyed import KeyedTable
from quotemill.sinks.tables import AppendTable, SnapshotTable
from quotemill.sources.tables import stream_files, table_path
from quotemill.streaming import market, market_sql, refresh_sql, trending, trending_sql
from quotemill.streaming.partitions import LoadIdPartitioner
from quotemill.streaming.refresh import WarehouseRefresh
from tests.compare import assert_results_equal, run_reference_query
from tests.samples import START, make_arrow_table, make_dataframe, poll, response

POLLS, LISTS = "market_polls", "trending_polls"
JOBS = {
    market.MarketState: (market_sql.MARKET_STATE, [POLLS]),
    market.QuoteArchive: (market_sql.QUOTE_ARCHIVE, [POLLS]),
    market.PriceCandles: (market_sql.PRICE_CANDLES, [POLLS]),
    market.MarketBreadth: (market_sql.MARKET_BREADTH, [POLLS]),
    market.MovementAlerts: (market_sql.MOVEMENT_ALERTS, [POLLS]),
    trending.TrendingEnrichment: (trending_sql.ENRICHED_ENTRIES, [LISTS, POLLS]),
    trending.TrendingSpells: (trending_sql.TRENDING_SESSIONS, [LISTS]),
}


class FileStreamSource:
    """A folder into which the rows of a table arrive file by file."""

    def __init__(self, spark, parent, table):
        self.table = table
        self.folder = parent / table
        self.folder.mkdir()
        self.stream = stream_files(
            spark, str(self.folder), TABLES[table], files_per_batch=1
        )
        self._numbers = itertools.count()

    def receive(self, *rows):
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{next(self._numbers)}.parquet",
        )


def make_out_of_order_batches(data_dir, table):
    """The middle loads, the last, the first, and then rows held back from all, with repeats."""
    rows = pq.read_table(table_path(data_dir, table)).to_pylist()
    random.Random(table).shuffle(rows)
    quarter = len(rows) // 4
    timely = sorted(rows[quarter:], key=lambda row: row["load_id"])
    return [
        timely[quarter : 2 * quarter],
        timely[2 * quarter :],
        timely[:quarter],
        rows[: quarter + 20],
    ]


@pytest.fixture
def stop_after(monkeypatch):
    """Let a test make the job fail right after its n-th write from now."""
    countdown = []

    def failing(write):
        def counted(*args, **kwargs):
            write(*args, **kwargs)
            if countdown and countdown.pop():
                raise OSError("power cut")

        return counted

    monkeypatch.setattr(AppendTable, "append", failing(AppendTable.append))
    monkeypatch.setattr(SnapshotTable, "_point_to", failing(SnapshotTable._point_to))
    return lambda writes: countdown.extend([True] + [False] * (writes - 1))


def get_job_tables(job):
    return [
        table
        for table in vars(job).values()
        if isinstance(table, AppendTable | KeyedTable)
    ]


@pytest.mark.parametrize("large_batches", [False, True])
@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_job_stopped_after_each_of_its_writes_ends_in_the_batch_result(
    spark, job, large_batches, tmp_path, awkward_tables, stop_after, request
):
    if large_batches:
        request.getfixturevalue("tiny_tasks")
    statement, tables = JOBS[job]
    inboxes = [FileStreamSource(spark, tmp_path, table) for table in tables]
    streams = [inbox.stream for inbox in inboxes]
    state = str(tmp_path / "state")
    arrivals = zip(
        *(make_out_of_order_batches(awkward_tables, table) for table in tables)
    )
    # A job that first notes the periods of newer loads is stopped there and at its next write.
    on_newer_loads = [1, 1] if hasattr(job(spark, state), "loads") else [1]
    for stops, arrival in zip([[], on_newer_loads, [2], [3]], arrivals):
        for inbox, rows in zip(inboxes, arrival):
            inbox.receive(*rows)
        for writes in stops:
            stop_after(min(writes, len(get_job_tables(job(spark, state)))))
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(spark, state).catch_up(*streams)
        result = job(spark, state).catch_up(*streams)
    assert_results_equal(result, run_reference_query(statement, awkward_tables))


def count_rows_written(folder, step):
    """Count the rows in the Parquet files that ``step`` adds below ``folder``."""
    before = set(folder.rglob("part-*.parquet"))
    step()
    return sum(
        pq.read_metadata(f).num_rows
        for f in set(folder.rglob("part-*.parquet")) - before
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_poll_writes_as_much_on_ten_times_the_state_and_a_repeat_nothing(
    spark, job, tmp_path
):
    def one_poll(load, coins):
        moment = START + timedelta(hours=load)
        quote = {"load_id": load, "extracted_at": moment, "last_updated": moment}
        prices = {"current_price": 1.0 + load, CHANGE_24H: 11.0 * (-1) ** load}
        return [
            quote | prices | {"id": f"coin-{n}", "item_no": n, "rank": n}
            for n in range(coins)
        ]

    def cost_of(rows, folder):
        running = job(spark, str(folder))
        batch = running.prepare(
            *(make_dataframe(spark, table, rows) for table in JOBS[job][1])
        )
        return count_rows_written(folder, lambda: running.apply(batch))

    costs = []
    for coins in (50, 500):
        folder = tmp_path / str(coins)
        cost_of([row for load in range(6) for row in one_poll(load, coins)], folder)
        costs.append(cost_of(one_poll(6, coins=5), folder))
    # Five coins in at most three tables, and one row for the period of the new load.
    assert 5 <= costs[0] == costs[1] <= 16
    assert cost_of(one_poll(1, coins=1) + one_poll(6, coins=5), folder) == 0


def test_polls_stop_waiting_once_they_are_complete_or_faulty(spark, tmp_path, caplog):
    job = WarehouseRefresh(Warehouse(spark, str(tmp_path)))

    def after(*responses):
        job.apply(make_dataframe(spark, "api_responses", responses))
        tables = job.waiting, job.warehouse.quarantine, job.warehouse.applied
        return [
            sorted(row.load_id for row in table.read().collect()) for table in tables
        ]

    # The error page in place of a listing is made up for the test.
    good = poll(1)
    faulty = [response(2, MARKETS_ENDPOINT, "<html>"), *poll(2)[1:]]
    assert after(*good[:2], *faulty[:2]) == [[1, 1], [2, 2], []]
    assert "1 poll(s) still lack a response; the oldest is load 1" in caplog.text
    for _ in range(2):
        assert after(good[2], faulty[2]) == [[], [2, 2, 2], [1]]


def test_loads_keep_their_period_whatever_their_ids_look_like(spark, tmp_path):
    def periods_of(days_by_load):
        rows = [
            {"load_id": n, "extracted_at": START + timedelta(d)}
            for n, d in days_by_load.items()
        ]
        batch = make_dataframe(spark, LISTS, rows)
        period = LoadIdPartitioner(spark, str(tmp_path), timedelta(days=1)).covering(
            batch
        )
        return dict(batch.select("load_id", period).collect())

    assert periods_of({-5: 0, 10**12: 0, 10**15: 1}) == {-5: 1, 10**12: 1, 10**15: 2}
    assert periods_of({-9: 7, 3: 8, 10**16: 1, 10**17: 2}) == {
        -9: 0,
        3: 1,
        10**16: 2,
        10**17: 3,
    }
    assert periods_of({-5: 0, 10**12: 0, 10**15: 1}) == {-5: 1, 10**12: 1, 10**15: 2}


def test_a_late_record_adds_one_alert_and_withdraws_another(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path, POLLS)
    job = market.MovementAlerts(spark, str(tmp_path / "state"))

    def alerts_after(changes_by_day):
        quote = {"id": "a", "current_price": 1.0}
        records = [
            quote
            | {
                "load_id": day,
                "extracted_at": START + timedelta(day),
                CHANGE_24H: change,
            }
            for day, change in changes_by_day.items()
        ]
        inbox.receive(*records)
        alerts = job.catch_up(inbox.stream)
        return dict(alerts.select("change_24h", "previous_change_24h").collect())

    assert alerts_after({1: 11.0, 2: 2.0, 4: 1.0, 9: 19.0}) == {11.0: None, 19.0: 1.0}
    earlier_days = job.chain.read([1, 2]).inputFiles()
    assert len(earlier_days) == 2
    assert alerts_after({5: 15.0}) == {11.0: None, 15.0: 1.0}
    assert alerts_after({20: 20.0, 21: -10.0}) == {11.0: None, 15.0: 1.0, -10.0: 20.0}
    assert set(job.chain.read([1, 2]).inputFiles()) >= set(earlier_days)


def test_a_late_entry_joins_two_spells(spark, tmp_path):
    inbox = FileStreamSource(spark, tmp_path, LISTS)
    job = trending.TrendingSpells(spark, str(tmp_path / "state"))
    first, second, third = (
        {"id": "a", "load_id": d, "extracted_at": START + timedelta(d)}
        for d in range(3)
    )
    inbox.receive(first, third)
    assert job.catch_up(inbox.stream).count() == 2
    inbox.receive(second, second)
    assert job.catch_up(inbox.stream).collect() == [
        ("a", START, START + timedelta(2), 3, 1)
    ]


def test_the_refresh_loads_polls_whose_responses_arrive_apart(
    spark, tmp_path, awkward_tables, stop_after
):
    inbox = FileStreamSource(spark, tmp_path, "api_responses")

    def catch_up():
        warehouse = Warehouse(
            spark, str(tmp_path / "warehouse"), start_from=awkward_tables
        )
        return WarehouseRefresh(warehouse).catch_up(inbox.stream)

    for number, rows in enumerate(
        make_out_of_order_batches(awkward_tables, "api_responses"), 1
    ):
        inbox.receive(*rows)
        stop_after(min(number, 3))
        with pytest.raises(StreamingQueryException, match="power cut"):
            catch_up()
        catch_up()
    assert_results_equal(
        catch_up(), run_reference_query(refresh_sql.REFRESHED_OBJECTS, awkward_tables)
    )
