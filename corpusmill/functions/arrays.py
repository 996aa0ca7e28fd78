"""Array expressions that the other modules build on."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    collect_list,
    explode,
    flatten,
    from_json,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def null_to_empty_array(array_col: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(array_col, array())


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal, passing all values to the JVM in one call regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Spark otherwise re-evaluates an expression inside an array lambda for every element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive ``value`` for a select so that a downstream filter reuses it instead of recomputing it."""
    return explode(array(value))


def collect_in_order(position: Column, value: Column) -> Column:
    """Collect a bounded group's values into an array ordered by ``position``, skipping rows with a null position."""
    entry = when(
        position.isNotNull(), struct(position.alias("position"), value.alias("value"))
    )
    return sort_array(collect_list(entry))["value"]


def sorted_set(array_col: Column) -> Column:
    """Return the distinct non-null elements in ascending order."""
    return sort_array(array_distinct(array_compact(array_col)))


def prefix_scan(
    array_col: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative integers in O(log n) passes over the array."""

    def scan_step(values: Column, stride: Column) -> Column:
        return transform(
            values, lambda x, i: combine(x, coalesce(get(values, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        passes = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), values, scan_step
        )

    return bind(array_col, scan)


def map_nested(
    groups: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Map ``func(item, group_index, item_index)`` over nested arrays and flatten; null arrays are treated as empty."""
    return flatten(
        transform(
            null_to_empty_array(groups),
            lambda group, g: transform(
                null_to_empty_array(group), lambda x, i: func(x, g, i)
            ),
        )
    )


def map_runs(
    array_col: Column,
    func: Callable[[Column, Column], Column],
    field: str | None = None,
) -> Column:
    """Apply ``func(start, length)`` to each run of consecutive equal non-null elements, comparing ``field`` if given."""

    def value_at(position: Column) -> Column:
        return get(array_col, position)[field] if field else get(array_col, position)

    boundaries = F.filter(
        sequence(lit(0), size(array_col)),
        lambda i: ~value_at(i).eqNullSafe(value_at(i - 1)),
    )
    return bind(
        boundaries,
        lambda offsets: transform(
            F.slice(offsets, 2, size(offsets)),
            lambda end, i: func(offsets[i], end - offsets[i]),
        ),
    )
