"""Helpers for building column expressions."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct, transform

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return true if no column is null. Unlike ``dropna``, this pushes down to the Parquet scan."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def bind(expr: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once, however often ``body`` references it."""
    return transform(array(expr), lambda bound: body(bound))[0]


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once, even if downstream filters or joins use them.

    After ``withColumns``, Catalyst inlines an expression into every predicate that uses it. A
    string would be parsed once per predicate, and plan branches would stop reusing shuffles.
    Wrapping the expressions in a generator prevents inlining, while predicates on other columns
    are still pushed down to the scan.
    """
    computed = struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", inline(array(computed)))
