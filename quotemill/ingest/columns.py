"""Schema inference and evolution for undeclared JSON fields.

These functions operate on DataFrames with a ``cells`` column: an array of the leaves extracted by
`quotemill.functions.documents.json_leaves`.
"""

import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from quotemill.functions.documents import allow_duplicate_keys, json_leaves
from quotemill.functions.folds import constant_array, bind_once
from quotemill.operators.keyed import quoted


def as_cell(leaf: Column) -> Column:
    """Project a leaf to its ``column_name``, ``kind`` and ``text`` fields."""
    return struct(*[leaf[name].alias(name) for name in ("column_name", "kind", "text")])


def with_leaves(df: DataFrame, json_column: str) -> DataFrame:
    """Add ``leaves`` (all leaves of a JSON column) and ``cells`` (only those outside arrays)."""
    allow_duplicate_keys(df.sparkSession)
    non_array_leaves = F.filter("leaves", lambda leaf: leaf.list_name.isNull())
    # Using a generator stops the optimizer from repeating the traversal for every reference to it.
    leaves_df = df.withColumn("leaves", explode(array(json_leaves(col(json_column)))))
    return leaves_df.withColumn("cells", transform(non_array_leaves, as_cell))


def build_field_catalog(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each populated field's inferred type, first and last load ID, and record count.

    All numbers are doubles, so later fractional values fit a column that began with integers.
    Mixed-type fields are strings. Fields are cataloged separately for each ``group_cols`` group.
    """
    # Most records share a schema, so aggregate by schema before exploding into fields.
    schema_cols = [
        col("cells.column_name").alias("names"),
        col("cells.kind").alias("kinds"),
    ]
    schemas_df = df.groupBy(*group_cols, *schema_cols).agg(
        F.min("load_id").alias("first"),
        F.max("load_id").alias("last"),
        count("*").alias("n"),
    )
    fields_df = schemas_df.select(
        "*", posexplode("names").alias("index", "column_name")
    )
    kind = col("kinds")[col("index")]
    # Different paths can flatten to the same name; count such a record only once.
    is_first_occurrence = (
        array_position("names", col("column_name")) == col("index") + 1
    )
    return fields_df.groupBy(*group_cols, "column_name").agg(
        when(F.min(kind) == F.max(kind), F.min(kind))
        .otherwise("string")
        .alias("column_type"),
        F.min("first").alias("first_load_id"),
        F.max("last").alias("last_load_id"),
        F.sum(when(is_first_occurrence, col("n"))).alias("filled_records"),
    )


def get_field_types(catalog: Iterable[Row]) -> dict[str, str]:
    """Map field names to types from collected `build_field_catalog` rows, most frequent first."""
    sorted_fields = sorted(
        catalog, key=lambda field: (-field.filled_records, field.column_name)
    )
    return {field.column_name: field.column_type for field in sorted_fields}


def widen_schema(
    df: DataFrame, field_types: Mapping[str, str], existing_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Pivot ``cells`` into one typed column per field in ``field_types`` or ``existing_df``.

    Returns the widened DataFrame, and ``existing_df`` with any column that now has conflicting
    types cast to string.
    """
    declared_cols = [name for name in df.columns if name != "cells"]
    existing_types = {
        name: dtype for name, dtype in existing_df.dtypes if name not in declared_cols
    }
    column_names = _resolve_column_names(field_types, declared_cols, existing_types)
    column_exprs = {
        name: lit(None).cast(dtype) for name, dtype in existing_types.items()
    }
    positions = {field: pos for pos, field in enumerate(sorted(field_types))}
    casts = {}
    for field, dtype in field_types.items():
        name, cell = column_names[field], col("cells")[positions[field]]
        if existing_types.get(name, dtype) != dtype:
            dtype, existing_col = "string", col(quoted(name))
            casts[name] = (
                _format_number(existing_col)
                if existing_types[name] == "double"
                else existing_col.cast(dtype)
            )
        column_exprs[name] = (
            _cell_to_string(cell) if dtype == "string" else cell.text.cast(dtype)
        )
    aligned_df = df.withColumn("cells", _align_cells(list(positions)))
    widened_df = aligned_df.select(
        *declared_cols, *(expr.alias(name) for name, expr in column_exprs.items())
    )
    return widened_df, existing_df.withColumns(casts)


def _resolve_column_names(
    fields: Iterable[str],
    declared_cols: Iterable[str],
    existing_types: Mapping[str, str],
) -> dict[str, str]:
    """Map fields to column names, adding a checksum on collision (Spark is case-insensitive)."""
    used_names = {name.lower() for name in ("", *declared_cols, *existing_types)}
    column_names = {}
    for field in fields:
        is_available = field in existing_types or field.lower() not in used_names
        column_names[field] = (
            field if is_available else f"{field}_{zlib.crc32(field.encode()):08x}"
        )
        used_names.add(column_names[field].lower())
    return column_names


def _align_cells(fields: list[str]) -> Column:
    """Return a row's first cell for each of the sorted ``fields``, or null if it is missing.

    Sorting the field names and cell names together places each field directly before its cell.
    This avoids a search per column, regardless of table width.
    """
    field_entries = constant_array(
        ({"name": f} for f in fields), "struct<name string, place int>"
    )
    cell_entries = transform(
        "cells",
        lambda cell, pos: struct(cell.column_name.alias("name"), pos.alias("place")),
    )

    def select_cells(sorted_entries: Column) -> Column:
        def get_cell_position(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            match_pos = when(
                next_entry["name"] == entry["name"], next_entry.place
            ).otherwise(-1)
            return when(entry.place.isNull(), match_pos)

        positions = array_compact(transform(sorted_entries, get_cell_position))
        return transform(positions, lambda pos: get("cells", pos))

    return bind_once(sort_array(concat(field_entries, cell_entries)), select_cells)


def _cell_to_string(cell: Column) -> Column:
    return when(
        cell.kind == "double", _format_number(cell.text.cast("double"))
    ).otherwise(cell.text)


def _format_number(number: Column) -> Column:
    """Format a number consistently, whether loaded before or after its column became a string."""
    as_long = number.try_cast("long")
    return when(as_long == number, as_long.cast("string")).otherwise(
        number.cast("string")
    )
