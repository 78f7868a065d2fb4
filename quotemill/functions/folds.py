"""Helpers for array literals, variable binding and iteration within a Column expression."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, from_json, get, lit, when


def constant_array(values: Sequence, element_type: str) -> Column:
    """Embed a large array of numbers, strings or structs in the query plan as a single literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, which is evaluated once however often it is referenced."""
    # Aggregating an empty array binds the initial value and, unlike transform, copies no result.
    return aggregate(array(), value, lambda acc, _: acc, func)


def count_up_to(ordered: Column, size: int, value: Column) -> Column:
    """Count the elements <= ``value`` in a sorted array of length ``size`` using binary search."""
    strides = [2**power for power in reversed(range(size.bit_length()))]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(ordered, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(lit(strides), lit(0), advance)
