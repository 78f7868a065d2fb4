"""Tests for loading polls: write modes, replays, rejected polls and schema evolution."""

import json

import pyarrow.parquet as pq
import pytest

from quotemill.ingest import loads_sql
from quotemill.ingest.extracts import extract_history
from quotemill.ingest.flat_history import FlatHistory, evolve_schema, flatten_nested
from quotemill.ingest.loads import load_endpoint, load_polls
from quotemill.ingest.warehouse import Warehouse
from quotemill.schemas import MARKETS_ENDPOINT
from quotemill.sources import responses as parsing
from quotemill.sources.tables import read_table
from tests.compare import assert_results_equal, run_reference_query
from tests.samples import make_dataframe, poll, response


def quote(coin, price, **fields):
    return {"id": coin, "current_price": price, **fields}


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def load(warehouse, *responses):
    load_polls(make_dataframe(warehouse.spark, "api_responses", responses), warehouse)


def state(warehouse):
    market_df, trending_df, global_stats_df = warehouse.tables().values()
    return (
        dict(market_df.select("id", "current_price").collect()),
        [row.id for row in trending_df.orderBy("rank").collect()],
        sorted(row.load_id for row in global_stats_df.collect()),
    )


def make_listing_responses(spark, **bodies_by_load):
    rows = [
        response(int(name[4:]), MARKETS_ENDPOINT, body)
        for name, body in bodies_by_load.items()
    ]
    return make_dataframe(spark, "api_responses", rows)


def test_loads_merge_replace_and_append_in_any_order(spark, warehouse):
    load(
        warehouse,
        *poll(
            1, [quote("a", 1, last_updated="2024-03-02T00:00:00Z"), quote("b", 2)], "ab"
        ),
    )
    assert state(warehouse) == ({"a": 1, "b": 2}, ["a", "b"], [1])
    for _ in range(2):
        load(warehouse, *poll(2, [quote("b", None), quote("c", 3)], "c"))
        assert state(warehouse) == ({"a": 1, "b": None, "c": 3}, ["c"], [1, 2])
    load(warehouse, *poll(4, [quote("a", 4, last_updated="2024-03-01T00:00:00Z")]))
    assert state(warehouse) == ({"a": 4, "b": None, "c": 3}, [], [1, 2, 4])
    load(
        Warehouse(spark, warehouse.path), *poll(3, [quote("a", 9), quote("d", 5)], "d")
    )
    assert state(warehouse) == ({"a": 4, "b": None, "c": 3, "d": 5}, [], [1, 2, 3, 4])


def test_backlog_merge_is_idempotent_and_independent_of_batching(
    spark, tmp_path, awkward_tables
):
    warehouse = Warehouse(spark, str(tmp_path), start_from=awkward_tables)
    polls_df = read_table(spark, awkward_tables, "market_polls")
    for batch in (2, 0, 1, 0):
        warehouse.merge_records(polls_df.filter(f"pmod(hash(load_id), 3) = {batch}"))
    assert_results_equal(
        warehouse.market_data.read(),
        run_reference_query(loads_sql.MERGED_BACKLOG, awkward_tables),
    )


def test_rejected_poll_is_fully_quarantined_and_leaves_tables_unchanged(
    warehouse, caplog
):
    rejected = poll(2, [quote("a", 2), quote("b", 2, last_updated="soon")], "b")
    for _ in range(2):
        load(warehouse, *poll(1, [quote("a", 1)], "a"), *rejected, *rejected)
    assert state(warehouse) == ({"a": 1}, ["a"], [1])
    quarantined = {
        row.endpoint: row.asDict() for row in warehouse.quarantine.read().collect()
    }
    verdicts = zip(rejected, ["bad_timestamp", "ok", "ok"])
    assert quarantined == {
        row["endpoint"]: row | {"verdict": verdict} for row, verdict in verdicts
    }
    assert warehouse.quarantine.read().count() == 3
    assert "Skipped 1 coins/markets response(s): bad_timestamp" in caplog.text


@pytest.mark.parametrize(
    ("table", "write"), [("market_data", "replace"), ("global_stats", "append")]
)
def test_rerun_completes_load_interrupted_between_writes(
    spark, warehouse, table, write
):
    def fail_write(*_):
        raise OSError("stopped")

    responses = poll(1, [quote("a", 1)], "a")
    setattr(getattr(warehouse, table), write, fail_write)
    with pytest.raises(OSError, match="stopped"):
        load(warehouse, *responses)
    restarted = Warehouse(spark, warehouse.path)
    load(restarted, *responses)
    assert state(restarted) == ({"a": 1}, ["a"], [1])


def test_market_data_adds_column_for_each_undeclared_field(spark, warehouse):
    first = [quote("a", 1, score=3, flag=1)]
    second = [
        quote(
            "b",
            1,
            score=2.5,
            flag="x",
            roi={"times": 2},
            tags=["t"],
            NAME="n",
            item_no=7,
        )
    ]
    load_endpoint(
        make_listing_responses(spark, load1=first), MARKETS_ENDPOINT, warehouse
    )
    load_endpoint(
        make_listing_responses(spark, load2=second), MARKETS_ENDPOINT, warehouse
    )
    duplicate_key_body = '[{"id": "c", "score": 1, "score": 9}]'
    load_endpoint(
        make_listing_responses(spark, load3=duplicate_key_body),
        MARKETS_ENDPOINT,
        warehouse,
    )
    coins_df = warehouse.market_data.read().orderBy("id")
    renamed_columns = [
        name for name in coins_df.columns if name.startswith(("NAME_", "item_no_"))
    ]
    assert coins_df.select(
        "score", "flag", "roi__times", "name", *sorted(renamed_columns)
    ).collect() == [
        (3.0, "1", None, None, None, None),
        (2.5, "x", 2.0, None, "n", 7.0),
        (9.0, None, None, None, None, None),
    ]
    assert json.loads(coins_df.collect()[1].extra_fields)["tags"] == ["t"]


def test_adds_columns_for_all_fields_of_wide_record_and_later_loads(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), flatten=True)
    extra_fields = {f"h{n}": n for n in range(1100)}
    load(warehouse, *poll(1, [{"id": "a", **extra_fields}]))
    load(warehouse, *poll(2, [quote("b", 2, later="x")]))
    for table in (warehouse.market_data, warehouse.flat.table()):
        wide_row, later_row = sorted(
            table.read().toArrow().to_pylist(), key=lambda row: row["id"]
        )
        assert wide_row.items() >= extra_fields.items()
        assert (later_row["current_price"], later_row["later"], later_row["h1099"]) == (
            2,
            "x",
            None,
        )


def test_many_arrays_flatten_to_child_tables_without_losing_loads(spark, tmp_path):
    history = FlatHistory(spark, str(tmp_path))
    arrays = {f"list{n}": [n, n] for n in range(101)}
    flatten_nested(
        make_listing_responses(spark, load1=[{"id": "a", "tags": ["x"]}]), history
    )
    flatten_nested(
        make_listing_responses(spark, load2=[{"id": "a", "tags": ["y"], **arrays}]),
        history,
    )

    def read_values(name):
        paths = history.table(f"market_data__{name}").locations
        return sorted(
            v for path in paths for v in pq.read_table(path)["value"].to_pylist()
        )

    assert len(history.tables()) == 103
    assert {name: read_values(name) for name in (*arrays, "tags")} == arrays | {
        "tags": ["x", "y"]
    }


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_mixed_type_column_formatting_is_independent_of_load_order(
    spark, tmp_path, order
):
    numbers = {
        "a": "1",
        "b": "1.0",
        "c": "2.50",
        "d": "1e3",
        "e": "12345678901",
        "f": "1e30",
    }
    body = ", ".join(
        f'{{"id": "{coin}", "mixed": {text}}}' for coin, text in numbers.items()
    )
    bodies = {1: f"[{body}]", 2: [{"id": "g", "mixed": "1.0"}]}
    warehouse = Warehouse(spark, str(tmp_path), flatten=True)
    for load_id in order:
        load(
            warehouse,
            response(load_id, MARKETS_ENDPOINT, bodies[load_id]),
            *poll(load_id)[1:],
        )
    for table in (warehouse.market_data, warehouse.flat.table()):
        actual = [row.mixed for row in table.read().orderBy("id").collect()]
        assert actual == ["1", "1", "2.5", "1000", "12345678901", "1.0E30", "1.0"]


@pytest.mark.parametrize("job", [load_polls, extract_history])
def test_incremental_run_parses_only_new_and_late_arriving_loads(
    spark, warehouse, job, monkeypatch
):
    def run_and_get_parsed_ids(responses):
        parsed_load_ids.clear()
        job(make_dataframe(spark, "api_responses", responses), warehouse)
        return parsed_load_ids

    def parse_spy(responses_df, *args):
        parsed_load_ids.update(row.load_id for row in responses_df.collect())
        return original_parse(responses_df, *args)

    parsed_load_ids = set()
    original_parse = parsing.parse_responses
    monkeypatch.setattr(parsing, "parse_responses", parse_spy)
    initial_responses = [
        *poll(5, [quote("a", 5)]),
        *poll(6, [{"id": None}]),
        *poll(7, [quote("b", 7)])[1:],
    ]
    assert run_and_get_parsed_ids(initial_responses) == {5, 6, 7}
    assert run_and_get_parsed_ids(initial_responses) == set()
    assert run_and_get_parsed_ids(
        [*initial_responses, *poll(1), poll(7, [quote("b", 7)])[0]]
    ) == {1, 7}
    table = "market_data" if job is load_polls else "market_polls"
    coins_df = read_table(spark, warehouse.path, table)
    assert sorted(row.id for row in coins_df.collect()) == ["a", "b"]


def test_flat_history_evolves_schema_and_preserves_existing_rows(spark, tmp_path):
    history = FlatHistory(spark, str(tmp_path))
    first = [{"id": "a", "score": 3, "flag": True, "never": None}]
    evolve_schema(make_listing_responses(spark, load1=first), history)
    evolve_schema(
        make_listing_responses(
            spark, load1=first, load3=[{"id": "a", "score": 2.5, "a": {"b": "c"}}]
        ),
        history,
    )
    evolve_schema(
        make_listing_responses(spark, load2=[{"id": "a", "flag": "maybe"}]), history
    )
    history_df = history.table().read()
    assert "never" not in history_df.columns
    assert history_df.orderBy("load_id").select(
        "load_id", "score", "flag", "a__b"
    ).collect() == [
        (1, 3.0, "true", None),
        (2, None, "maybe", None),
        (3, 2.5, None, "c"),
    ]


def test_each_array_becomes_child_table_with_parent_key(spark, tmp_path):
    history = FlatHistory(spark, str(tmp_path / "flat"))
    record = {
        "id": "a",
        "roi": {"times": 2},
        "tags": ["x", None, "z"],
        "venues": [{"share": 0.5}, {"share": 1, "pairs": [{"unit": "eur"}]}],
        "/../../escape": [1],
    }
    for _ in range(2):
        flatten_nested(
            make_listing_responses(spark, load7=[{"id": "plain"}, record]), history
        )

    def collect_rows(table, *columns):
        return sorted(
            history.table(table)
            .read()
            .select("load_id", "item_no", "id", *columns)
            .collect()
        )

    assert collect_rows("market_data", "roi__times") == [
        (7, 1, "plain", None),
        (7, 2, "a", 2.0),
    ]
    assert collect_rows("market_data__tags", "list_index", "value") == [
        (7, 2, "a", 0, "x"),
        (7, 2, "a", 2, "z"),
    ]
    assert collect_rows("market_data__venues", "list_index", "share") == [
        (7, 2, "a", 0, 0.5),
        (7, 2, "a", 1, 1.0),
    ]
    assert collect_rows("market_data__venues__pairs", "list_path", "unit") == [
        (7, 2, "a", "1.0", "eur")
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["flat"]


def test_extracted_history_is_readable_as_input_tables(spark, warehouse):
    responses_df = make_dataframe(
        spark,
        "api_responses",
        [*poll(1, [quote("a", 1)], "ab"), *poll(2, [quote("a", 2)], "a")],
    )
    extract_history(responses_df.filter("load_id = 2"), warehouse)
    extract_history(responses_df, warehouse)
    polls_df = read_table(spark, warehouse.path, "market_polls")
    assert sorted(polls_df.select("load_id", "current_price").collect()) == [
        (1, 1.0),
        (2, 2.0),
    ]
    assert read_table(spark, warehouse.path, "trending_polls").count() == 3
