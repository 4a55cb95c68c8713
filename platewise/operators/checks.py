"""Generic data checks. Each returns its violations as a DataFrame; empty means pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F


def null_counts(df: DataFrame, relation: str, columns: Sequence[str]) -> DataFrame:
    """One row per column with the number of NULLs; a single aggregation over the table."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(relation).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("failures"))
        for c in columns])).alias("r")).select("r.*")


def duplicate_values(df: DataFrame, relation: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)
            .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                    F.col(column).cast("long").alias("value"), F.col("count").alias("occurrences")))


def orphan_values(child: DataFrame, child_name: str, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-NULL child keys with no parent row; the child is counted per key first,
    so only one row per key meets the parent."""
    keys = child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
    parents = parent.select(F.col(parent_column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return (keys.join(parents, "value", "left_anti")
            .select(F.lit(child_name).alias("child_model"), F.lit(column).alias("child_column"),
                    F.col("value").cast("long").alias("value"), F.col("count").alias("occurrences")))


def unaccepted_values(df: DataFrame, column: str, accepted: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``accepted`` with their row counts."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(accepted))).groupBy(c.alias(column)) \
        .agg(F.count(F.lit(1)).alias("occurrences"))


def is_outside(column: str, low: float | None, high: float | None, inclusive: bool = True) -> Column:
    """Whether a non-NULL value lies outside its range; NULL passes. Without ``inclusive`` the
    bounds themselves are outside too."""
    c = F.col(column)
    outside = F.lit(False)
    if low is not None:
        outside = outside | ((c < low) if inclusive else (c <= low))
    if high is not None:
        outside = outside | ((c > high) if inclusive else (c >= high))
    return c.isNotNull() & outside


def out_of_range_counts(df: DataFrame, relation: str, ranges: Sequence[tuple[str, float | None, float | None]],
                        inclusive: bool = True, where: Column | None = None) -> DataFrame:
    """One row per (column, low, high) with the number of values outside; a single aggregation.

    ``where`` restricts the check to some rows."""
    rows = df if where is None else df.where(where)
    agg = rows.agg(*[F.count_if(is_outside(c, low, high, inclusive)).alias(c) for c, low, high in ranges])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(relation).alias("relation"), F.lit(c).alias("column_name"), F.col(c).alias("failures"))
        for c, _, _ in ranges])).alias("r")).select("r.*")


def duplicate_combinations(df: DataFrame, relation: str, date_col: str, id_col: str) -> DataFrame:
    """(date, id) pairs held by more than one row; NULL parts group like any other value."""
    return (df.groupBy(date_col, id_col).count().where(F.col("count") > 1)
            .select(F.lit(relation).alias("relation"), F.col(date_col).alias("date_value"),
                    F.col(id_col).cast("long").alias("id_value"), F.col("count").alias("occurrences")))


def dated_after(df: DataFrame, source: str, date_col: str, today: Column) -> DataFrame:
    """Rows dated strictly after ``today``, tagged with their source."""
    return df.where(F.col(date_col) > today).select(F.col(date_col).alias("date_value"),
                                                    F.lit(source).alias("source"))


@dataclass(frozen=True)
class RangeRule:
    """A range that the values of a column must keep, on all rows or those that ``where`` selects."""

    name: str
    relation: str
    column: str
    minimum: float | None = None
    maximum: float | None = None
    inclusive: bool = True
    where: str | None = None


def scoped_range_checks(relations: Mapping[str, DataFrame], rules: Sequence[RangeRule]) -> DataFrame:
    """Per rule the rows it ``checked`` and the ``failures`` among them; NULL values never fail.

    All rules of a relation are counted in one aggregation.
    """
    results = []
    for relation in dict.fromkeys(r.relation for r in rules):
        own = [r for r in rules if r.relation == relation]
        counts = []
        for i, r in enumerate(own):
            selected = F.lit(True) if r.where is None else F.expr(r.where)
            outside = is_outside(r.column, r.minimum, r.maximum, r.inclusive)
            counts += [F.count_if(selected).alias(f"checked_{i}"), F.count_if(selected & outside).alias(f"failures_{i}")]
        rows = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.col(f"checked_{i}").alias("checked"),
                                  F.col(f"failures_{i}").alias("failures")) for i, r in enumerate(own)))
        results.append(relations[relation].agg(*counts).select(F.explode(rows).alias("r")).select("r.*"))
    return reduce(DataFrame.unionByName, results)
