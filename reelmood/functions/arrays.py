"""Expressions over array columns."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark does not eliminate common subexpressions inside lambdas, so a direct reference to an
    expensive expression would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), func)[0]


def explode_rows(
    df: DataFrame, array: Column, name: str, *keep_cols: str | Column
) -> DataFrame:
    """Explode into rows of ``keep_cols``, a zero-based ``position`` and the element as ``name``.

    A plain ``explode`` makes the optimiser infer a non-empty filter and push it down towards the
    scan, which re-evaluates all the upstream text cleaning. The outer variant avoids this.
    """
    exploded_df = df.select(
        *keep_cols, F.posexplode_outer(array).alias("position", name)
    )
    return exploded_df.filter(F.col("position").isNotNull())


def constant_vector(values: Iterable[float]) -> Column:
    """An ``array<double>`` literal, sent to the JVM in one call."""
    return F.expr(f"array({', '.join(f'{float(value)!r}D' for value in values)})")


def remove_words(tokens_col: str, words: Iterable[str]) -> Column:
    """Filter ``words`` out of the array column ``tokens_col``, preserving duplicates.

    The list is sent to the JVM as a single SQL string, with all characters outside a-z escaped.
    Building it from literals would take several calls per word.
    """

    def to_sql_literal(word: str) -> str:
        return (
            "'" + re.sub("[^a-z]", lambda match: f"\\U{ord(match[0]):08x}", word) + "'"
        )

    in_list = ", ".join(map(to_sql_literal, sorted(words)))
    return (
        F.expr(f"filter(`{tokens_col}`, _w -> _w NOT IN ({in_list}))")
        if in_list
        else F.col(tokens_col)
    )


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column, right: Column) -> Column:
    return total(F.zip_with(left, right, lambda a, b: a * b))


def norm(values: Column) -> Column:
    """Compute the L2 norm in double precision."""
    doubles = values.cast("array<double>")
    return F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda acc, x: acc + x * x))


def unit_length(values: Column) -> Column:
    """Scale a vector to unit L2 norm, leaving zero vectors unchanged."""
    norms = F.array_repeat(norm(values), F.size(values))
    return F.zip_with(values, norms, lambda x, l2: F.when(l2 > 0, x / l2).otherwise(x))


def count_values(values: Column) -> Column:
    """Return the distinct values, ascending, and their counts as ``struct<indices, values>``."""

    def run_length_encode(sorted_values: Column) -> Column:
        def mark_run_end(value: Column, position: Column) -> Column:
            return F.when(
                ~value.eqNullSafe(F.get(sorted_values, position + 1)), position + 1
            )

        def build_counts(ends: Column) -> Column:
            counts = F.transform(
                ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
            )
            distinct = F.transform(ends, lambda end: sorted_values[end - 1])
            return F.struct(
                distinct.alias("indices"), counts.cast("array<double>").alias("values")
            )

        return bind(
            F.array_compact(F.transform(sorted_values, mark_run_end)), build_counts
        )

    return bind(F.sort_array(values), run_length_encode)
