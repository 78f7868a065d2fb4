"""Small synthetic test tables, written by hand or generated randomly to cover edge cases."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill import schemas
from quotemill.schemas import CHANGE_1H, CHANGE_7D, CHANGE_24H, TABLES

# The weeks after this date include the start of daylight saving time in the test time zone.
START = datetime(2024, 3, 1)
MICROSECOND = timedelta(microseconds=1)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. Omitted columns get a default if non-nullable, otherwise null."""
    rows_with_defaults = [
        {"load_id": 1, "item_no": position, "rank": position, "extracted_at": START}
        | dict(row)
        for position, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(TABLES[name]))


def make_dataframe(
    spark: SparkSession, name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(directory: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)


def response(load_id: int, endpoint: str, body, status: int | None = 200) -> dict:
    """Build a raw API response row, serializing the body as JSON unless it is a string or None."""
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    extracted_at = START + timedelta(minutes=load_id % 100_000)
    return {
        "load_id": load_id,
        "endpoint": endpoint,
        "extracted_at": extracted_at,
        "http_status": status,
        "body": body_text,
    }


def poll(load_id: int, listing=(), trending_ids=()) -> list[dict]:
    """Build the three API responses of a successful poll."""
    entries = [{"item": {"id": coin}} for coin in trending_ids]
    return [
        response(load_id, schemas.MARKETS_ENDPOINT, list(listing)),
        response(load_id, schemas.TRENDING_ENDPOINT, {"coins": entries}),
        response(load_id, schemas.GLOBAL_ENDPOINT, {"data": {}}),
    ]


class EdgeCaseFeed:
    """A synthetic feed with frequent ties, nulls, zeros, duplicates and late-arriving polls.

    The data is skewed: one coin has a third of the records, and one poll and one trending list
    are much larger than the rest.
    """

    HOT = "hot"
    COINS = (
        "a",
        "A",
        "a ",
        " a",
        "",
        "é",
        "～",
        "😀",
        *(f"coin-{n}" for n in range(36)),
    )
    # Coins present in every poll, mapped to their possible prices.
    STEADY = {
        "pegged": (1.0,),
        "Ｚ": (1.0, 1.5, 4.0),
        "𝐙": (2.0, 3.0),
        "gappy": (None, 1.0, 5.0, 5.5),
    }
    CHANGES = (
        None,
        0.0,
        -0.0,
        5.0,
        -5.0,
        10.0,
        -10.0,
        10.5,
        -12.0,
        1.005,
        -2.675,
        0.125,
        3.0,
    )
    PRICES = (
        None,
        0.0,
        -1.0,
        1.0,
        1.0,
        1.0,
        1.04,
        1.05,
        0.95,
        1.1,
        1.2,
        0.9,
        0.2,
        5.0,
        5.5,
        1000.0,
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = lambda *choices: self.random.choice(choices)
        days = [day for day in range(24) if day not in (3, 14, 15)]
        hours = (0, 0.25, 2.5, 3, 12, 23.75)
        start_times = {
            START + timedelta(days=d, hours=self.pick(*hours))
            for d in days
            for _ in range(4)
        }
        self.loads = {
            (s - datetime(1970, 1, 1)) // MICROSECOND: s for s in sorted(start_times)
        }

    def tables(self) -> dict[str, list[dict]]:
        load_ids = list(self.loads)
        largest_load_id = self.pick(*load_ids)
        market_rows = [
            self._quote(load_id, self._coin()) | {"item_no": item_no}
            for load_id in load_ids
            for item_no in range(
                1, 200 if load_id == largest_load_id else self.pick(2, 12, 20)
            )
        ]
        market_rows += [
            self._quote(load_id, coin)
            | {"item_no": item_no, "current_price": self.pick(*prices)}
            for load_id in load_ids
            for item_no, (coin, prices) in enumerate(self.STEADY.items(), 200)
        ]
        trending_rows = [
            self._entry(
                load_id,
                rank,
                self._listed_coin(load_id, wide=load_id == largest_load_id),
            )
            for load_id in load_ids
            for rank in range(
                1, 120 if load_id == largest_load_id else self.pick(1, 2, 5, 7)
            )
        ]
        existing_rows = [
            self._quote(self.pick(*load_ids), coin)
            for coin in (self.HOT, "gone", *self.COINS[:-4])
        ]
        existing_rows += [
            {"id": coin, "current_price": 1.0, "market_cap_rank": 5}
            for coin in self.STEADY
        ]
        responses = [
            row for load_id in load_ids[::2] for row in self._responses(load_id)
        ]
        responses += poll(load_ids[-1] + 1, trending_ids=["a", None, "a"])
        return {
            "market_data": existing_rows,
            "market_polls": self._delivered(market_rows),
            "trending_coins": [
                self._entry(load_ids[5], n, c)
                for n, c in enumerate(("a", None, "a", "x"), 1)
            ],
            "trending_polls": self._delivered(trending_rows),
            "global_stats": self._delivered(
                [self._figures(load_id) for load_id in load_ids[4:-6]]
            ),
            "api_responses": self._delivered(responses),
        }

    def _delivered(self, rows: list[dict]) -> list[dict]:
        with_duplicates = (
            rows + self.random.choices(rows, k=len(rows) // 5) + [self.pick(*rows)] * 40
        )
        return self.random.sample(with_duplicates, len(with_duplicates))

    def _coin(self) -> str:
        return self.pick(self.HOT, self.pick(*self.COINS[:8]), self.pick(*self.COINS))

    def _listed_coin(self, load_id: int, wide: bool) -> str | None:
        if wide:
            return self.pick(None, *self.COINS)
        offset = self.loads[load_id].day % 7 * 2
        return self.pick(
            None, self.HOT, self._coin(), *self.COINS[offset : offset + 3] * 3
        )

    def _taken(self, load_id: int) -> datetime:
        return self.loads[load_id] + timedelta(hours=self.pick(*[0] * 12, 24, 50))

    def _quote(self, load_id: int, coin: str) -> dict:
        ages = [timedelta(hours=hours) for hours in (0, 0, 0, 1, -1, 24, 25)]
        age = self.pick(None, MICROSECOND, timedelta(hours=24) + MICROSECOND, *ages)
        measures = {
            name: self.pick(None, 0.0, 1.0, 3.0, 8.0, 800.0)
            for name in schemas.QUOTE_MEASURES
        }
        changes = {
            name: self.pick(*self.CHANGES)
            for name in (CHANGE_1H, CHANGE_24H, CHANGE_7D)
        }
        quoted_at = None if age is None else self.loads[load_id] - age
        return (
            measures
            | changes
            | {
                "load_id": load_id,
                "id": coin,
                "name": self.pick(*["Name"] * 8, "name ", None),
                "symbol": self.pick(
                    *["abc"] * 12, " ABC ", "abc\t", "É", "é", "", " ", None
                ),
                "current_price": self.pick(*self.PRICES),
                "market_cap": self.pick(None, 0.0, *[7.0, 20.0] * 5, 1e3, 1e9),
                "market_cap_rank": self.pick(
                    None, 1, 10, 11, 50, 51, 100, 101, 250, 251
                ),
                "last_updated": quoted_at,
                "last_updated_dt": quoted_at,
                "extracted_at": self._taken(load_id),
            }
        )

    def _entry(self, load_id: int, rank: int, coin: str | None) -> dict:
        return {
            "load_id": load_id,
            "rank": rank,
            "id": coin,
            "price_btc": self.pick(None, 0.5),
            "extracted_at": self._taken(load_id),
        }

    def _figures(self, load_id: int) -> dict:
        return {
            "load_id": load_id,
            "total_market_cap_usd": self.pick(
                None, 0.0, 100.0, 101.0, 103.0, 110.0, 120.0, 500.0
            ),
            "btc_dominance": self.pick(None, 51.125, 0.285),
            "market_cap_change_percentage_24h": self.pick(*self.CHANGES),
            "extracted_at": self._taken(load_id),
        }

    def _sparse(self, **fields) -> dict:
        return {
            name: self.pick(*[value] * 5, None)
            for name, value in fields.items()
            if self.pick(0, 1, 1)
        }

    def _element(self) -> dict:
        timestamps = (
            "2024-03-10T02:30:00Z",
            "2024-03-10T08:00:00.123+05:30",
            "2024-03-09T21:30:00-05:00",
            "",
        )
        return {"id": self.pick(*[self._coin()] * 40, None)} | self._sparse(
            name='Zoë "\\" \n😀',
            current_price=self.pick(3, 1.5, 1e-9, 12345678901234567890),
            market_cap_rank=self.pick(1, 300),
            last_updated=self.pick(*timestamps * 8, "soon", "2024-02-30T00:00:00Z"),
            ath_date=self.pick(*timestamps, "now"),
            Name="a key in another case",
            score=self.pick(1, 2.5),
            mixed=self.pick(1, "one", True),
            listing={
                "verified": True,
                "chain": self._sparse(decimals=8, **{"a.b `c`": "odd"}),
            },
            tags=["x", None, 2],
            venues=[
                {"share": 0.5, "pairs": [{"quote": {"id": "y"}}]},
                {},
                {"grid": [[1], [2, 3]]},
            ],
        )

    def _responses(self, load_id: int) -> list[dict]:
        item = self._sparse(
            id=self._coin(), coin_id=7, name="Ünï", price_btc=2, score=0
        )
        global_stats = self._sparse(
            markets=80,
            total_market_cap=self._sparse(usd=12000.5, USD=1, eur=11000),
            total_volume=self._sparse(usd=3000),
            market_cap_percentage=self._sparse(btc=51.125, eth=10),
        )
        bodies = {
            schemas.MARKETS_ENDPOINT: [
                self._element() for _ in range(self.pick(0, 2, 6))
            ],
            schemas.TRENDING_ENDPOINT: self._sparse(
                coins=[{"item": item}, {}, None, {"item": item}]
            ),
            schemas.GLOBAL_ENDPOINT: self._sparse(data=global_stats),
            "Global": {},
        }
        responses = []
        for endpoint, body in bodies.items():
            text = json.dumps(
                body, indent=self.pick(None, 1), ensure_ascii=self.pick(True, False)
            )
            # Occasionally corrupt the body. These failure modes are synthetic.
            corrupted = (text[:-1], text + "]", "<html>", "", "[1]", "[]", "{}", None)
            text = self.pick(*[text] * 80, *corrupted)
            status = self.pick(*[200] * 40, 399, 400, None)
            responses.append(
                response(load_id, endpoint, text, status)
                | {"extracted_at": self._taken(load_id)}
            )
        return self.random.sample(responses, self.pick(*[4] * 9, 3, 1))
