"""Check that child tables stay in sync with parent rows across loads, restarts and deliveries."""

import pytest

from quotemill.ingest.child_tables import unpivot_child_tables
from quotemill.ingest.loads import load_polls
from quotemill.ingest.warehouse import Warehouse, parse_for_loading
from tests.samples import make_dataframe, poll

TAGS_TABLE = "market_data__tags"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def merge(warehouse, load_id, **coins):
    listing = [{"id": coin} | fields for coin, fields in coins.items()]
    responses_df = make_dataframe(
        warehouse.spark, "api_responses", poll(load_id, listing)
    )
    warehouse.merge_listings(parse_for_loading(responses_df))


def collect_list_elements(df):
    return sorted(df.select("id", "list_index", "value").collect())


def test_unpivot_restores_original_field_names_and_types(spark, warehouse):
    merge(warehouse, 1, a={"Venues": [{"id": "v", "share": 1}]})
    merge(warehouse, 2, b={"Venues": [None, {"share": "1", "open": True}]})
    (venues_df,) = (table.read() for table in warehouse.children.tables().values())
    typed_df = venues_df.select("id", "share", "open")
    assert sorted(typed_df.collect()) == [("a", "1", None), ("b", "1", True)]
    assert sorted(unpivot_child_tables(spark, [venues_df]).collect()) == [
        ("a", 1, "market_data__Venues", "0", "id", None, "v"),
        ("a", 1, "market_data__Venues", "0", "share", 1.0, None),
        ("b", 2, "market_data__Venues", "1", "open", None, "true"),
        ("b", 2, "market_data__Venues", "1", "share", None, "1"),
    ]
