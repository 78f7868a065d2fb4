"""Strict JSON parsing and arbitrary-depth flattening with native Spark expressions (no UDFs)."""

import json
import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    map_filter,
    parse_json,
    regexp_count,
    schema_of_variant,
    sequence,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from quotemill.functions.folds import bind_once

PATH_SEPARATOR = "__"

# Unguessable, so input text cannot close or reopen its JSON envelope without being detected.
_SENTINEL = secrets.randbits(53)
_NODES_TYPE = (
    "array<struct<list_name string, list_path string, keys string, value variant>>"
)
_NESTED = "nested"
# Maps the first two letters of a variant's type name to its kind. Nulls have no entry.
_KIND_BY_TYPE_PREFIX = {
    "ST": "string",
    "BO": "boolean",
    "BI": "double",
    "DE": "double",
    "DO": "double",
    "OB": _NESTED,
    "AR": _NESTED,
}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_document(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as exactly one JSON array or object matching ``schema``, or return null.

    Plain ``from_json`` ignores trailing text and accepts an object as a single-element array.
    Wrapping the text in an envelope, directly followed by a sentinel document, detects both cases
    in one pass. A field with a type mismatch becomes null; only then is a second parse needed, to
    distinguish the mismatch from malformed JSON.
    """
    key = str(_SENTINEL)
    sentinel_json = json.dumps(_build_sentinel_document(schema))
    envelope_schema = (
        StructType().add(key, ArrayType(schema)).add("unreadable", StringType())
    )
    wrapped = concat(lit(f'{{"{key}":['), text, lit(f",{sentinel_json}]}}"))
    expected_sentinel = from_json(lit(sentinel_json), schema).cast("string")

    def unwrap(parsed: Column) -> Column:
        is_well_formed = (
            parsed.unreadable.isNull() | try_parse_json(parsed.unreadable).isNotNull()
        )
        is_single_document = get(parsed[key], 1).cast("string") == expected_sentinel
        return when(is_single_document & is_well_formed, parsed[key][0])

    return bind_once(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap)


def _build_sentinel_document(schema: DataType) -> list | dict | int:
    """Build a document that matches ``schema`` and has the sentinel as its first value."""
    if isinstance(schema, ArrayType):
        return [_build_sentinel_document(schema.elementType)]
    if isinstance(schema, StructType):
        return {schema[0].name: _build_sentinel_document(schema[0].dataType)}
    return _SENTINEL


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in variants, keeping the last value as ``from_json`` does.

    `extract_unknown_fields` and `json_leaves` would otherwise fail on this valid JSON.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def extract_unknown_fields(text: Column, known_fields: Sequence[str]) -> Column:
    """For each object in a JSON array, return the fields not in ``known_fields`` as JSON."""

    def serialize_unknown(fields: Column) -> Column:
        return to_json(map_filter(fields, lambda key, _: ~key.isin(known_fields)))

    objects = try_variant_get(parse_json(text), "$", "array<map<string, variant>>")
    return transform(objects, serialize_unknown)


def _object_entries(value: Column) -> Column:
    return map_entries(try_variant_get(value, "$", "map<string, variant>"))


def _make_node(
    list_name: Column, list_path: Column, keys: Column, value: Column
) -> Column:
    return struct(
        list_name.alias("list_name"),
        list_path.alias("list_path"),
        keys.alias("keys"),
        value.alias("value"),
    )


def _make_leaf(
    list_name: Column, list_path: Column, keys: Column, value: Column, depth: Column
) -> Column:
    kind_by_prefix = from_json(
        lit(json.dumps(_KIND_BY_TYPE_PREFIX)), "map<string, string>"
    )
    return struct(
        list_name.alias("list_name"),
        list_path.alias("list_path"),
        coalesce(keys, lit("value")).alias("column_name"),
        depth.alias("depth"),
        kind_by_prefix[schema_of_variant(value).substr(1, 2)].alias("kind"),
        value.cast("string").alias("text"),
    )


def _expand_children(node: Column) -> Column:
    """Return a node's children. Object fields extend its key path; array elements reset it."""

    def make_field_node(entry: Column) -> Column:
        keys = concat_ws(PATH_SEPARATOR, node.keys, entry.key)
        return _make_node(node.list_name, node.list_path, keys, entry.value)

    def make_element_node(value: Column, index: Column) -> Column:
        list_name = concat_ws(
            PATH_SEPARATOR, node.list_name, coalesce(node.keys, lit(""))
        )
        list_path = concat_ws(".", node.list_path, index.cast("string"))
        return _make_node(list_name, list_path, lit(None).cast("string"), value)

    elements = try_variant_get(node.value, "$", "array<variant>")
    return coalesce(
        transform(_object_entries(node.value), make_field_node),
        transform(elements, make_element_node),
    )


def _split_leaves_and_containers(
    level: Column, unpack: Callable[[Column], tuple], depth: Column
) -> Column:
    """Split one nesting level into scalar ``leaves`` and ``containers`` still to be traversed."""

    def split_items(items: Column) -> Column:
        def split_by_kind(leaves: Column) -> Column:
            nested = F.filter(items, lambda _, index: leaves[index].kind == _NESTED)
            return struct(
                transform(nested, lambda item: _make_node(*unpack(item))).alias(
                    "containers"
                ),
                F.filter(leaves, lambda leaf: leaf.kind != _NESTED).alias("leaves"),
            )

        return bind_once(
            transform(items, lambda item: _make_leaf(*unpack(item), depth)),
            split_by_kind,
        )

    return bind_once(level, split_items)


def json_leaves(text: Column) -> Column:
    """Return an array of all non-null scalars in a JSON object, at any nesting depth.

    Each leaf has these fields:

    - ``list_name``: key path of the innermost enclosing array, or null outside arrays
    - ``list_path``: dot-separated element indices, one per enclosing array
    - ``column_name``: key path relative to that element or the root, or "value" for a scalar element
    - ``depth``: nesting depth, starting at 1 for top-level fields
    - ``kind``: "double", "boolean" or "string"
    - ``text``: the value as a string

    Top-level scalars are extracted in one step, and only nested fields are traversed,
    breadth-first. The number of opening brackets is an upper bound on the depth.
    """
    null_string = lit(None).cast("string")

    def expand_level(acc: Column, depth: Column) -> Column:
        level = flatten(transform(acc.containers, _expand_children))
        split = _split_leaves_and_containers(
            level, lambda n: (n.list_name, n.list_path, n.keys, n.value), depth
        )
        next_acc = bind_once(
            split, lambda s: s.withField("leaves", concat(acc.leaves, s.leaves))
        )
        return when(size(acc.containers) > 0, next_acc).otherwise(acc)

    def collect_leaves(top_level: Column) -> Column:
        depths = sequence(lit(2), regexp_count(text, lit(r"[\[{]")))
        # The initial value sets the accumulator type, so cast it to allow deeper nodes' null keys.
        nodes = top_level.containers.cast(_NODES_TYPE).alias("containers")
        initial = struct(nodes, F.slice(top_level.leaves, 1, 0).alias("leaves"))
        nested_leaves = aggregate(depths, initial, expand_level, lambda acc: acc.leaves)
        is_flat = size(top_level.containers) == 0
        return when(is_flat, top_level.leaves).otherwise(
            concat(top_level.leaves, nested_leaves)
        )

    entries = _object_entries(parse_json(text))
    top_level = _split_leaves_and_containers(
        entries,
        lambda entry: (null_string, null_string, entry.key, entry.value),
        lit(1),
    )
    return bind_once(top_level, collect_leaves)
