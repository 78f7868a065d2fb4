"""Small synthetic corpora and helpers for the tests."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

_ID, _TEXT = pa.int64(), pa.string()
SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": _ID, "text": _TEXT, "lang": _TEXT, "source": _TEXT}
    ),
    "benchmark": pa.schema({"item_id": _ID, "text": _TEXT}),
    "labels": pa.schema({"doc_id": _ID, "quality": pa.int32()}),
    "pages": pa.schema({"page_id": _ID, "url": _TEXT, "html": _TEXT}),
}
# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = """
    before candidate content count digest draw epoch fingerprint found held_out hits ids items kept
    key label original path pattern payload phase position rank row row_key row_no score shard size
    word _salt
""".split()
SYLLABLES = {
    "north": ["th", "ing", "er", "wh", "ou", "st"],
    "south": ["ción", "ll", "ño", "que", "er", "as"],
    "east": ["жи", "ко", "ст", "во", "ны"],
}


def generate_text(seed: int, num_words: int = 60, lang: str = "north") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blank and very long texts, ties, and duplicate texts, IDs and rows."""
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 120_000)
    return [
        (1, base_text, "north", "web"),
        (1, base_text, "north", "web"),
        (1, generate_text(3, lang="south"), "south", "books"),
        (2, base_text.replace(" ", "\n"), "north", "news"),
        (3, f"  {base_text}\t", None, None),
        (4, base_text.upper(), "north", "web"),
        (5, None, None, None),
        (6, "", "north", "web"),
        (7, " \t\n\v\f\r", "south", ""),
        (8, "One<|endoftext|>", "north", "Web"),
        (9, "İstanbul ÉCOLE straße 😀\x00 é\x1c\u0085x", "east", "ünï"),
        (10, long_text, "north", "books"),
        (11, f"{long_text} end", "north", "books"),
        (12, "12 345 ... ٣ — !!!", None, "web"),
        (-(2**63), generate_text(4, lang="east"), "east", "news"),
        (2**63 - 1, generate_text(5), "north", "news"),
        (None, base_text, "north", "web"),
        (None, generate_text(6), "north", None),
        (None, None, None, None),
    ]


def get_ids_and_texts(rows: Iterable[tuple]) -> list[tuple]:
    return [row[:2] for row in rows]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = SCHEMAS[table_name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    return df.withColumns(extra_columns | {"a.b `c`": create_map(lit("k"), lit(1))})


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count rows as tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
