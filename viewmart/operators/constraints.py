"""Validate declared table constraints with queries, since Parquet does not enforce them."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from viewmart.schemas import Table


class ConstraintError(ValueError):
    """Raised when data violates a declared constraint, or would violate one after a change."""

    @classmethod
    def about(cls, failures: list[Row]) -> "ConstraintError":
        template = "{violations} rows break {rule} on {table_name}.{column_name}"
        return cls(
            "; ".join(template.format(**failure.asDict()) for failure in failures)
        )


def audit_constraints(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one result row per primary key, not-null and foreign key constraint in ``tables``.

    Columns: ``table_name``, ``rule``, ``column_name``, ``checked_rows``, ``violations`` (number of
    violating rows) and ``passed``.
    """
    results_df = reduce(
        DataFrame.union, (_audit_key(table, tables) for table in tables)
    )
    return results_df.selectExpr("*", "violations = 0 AS passed")


def get_failed_constraints(tables: Mapping[Table, DataFrame]) -> list[Row]:
    """Collect the failed ``audit_constraints`` results, at most one row per constraint."""
    return [
        result for result in audit_constraints(tables).collect() if not result["passed"]
    ]


def flag_missing_parents(
    df: DataFrame, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a ``missing_<key>`` flag per parent, true if a non-null foreign key has no match."""
    for parent, parent_df in parents.items():
        (key,) = parent.key
        df = (
            df.join(parent_df.selectExpr(key, "true AS found"), key, "left")
            .withColumn(f"missing_{key}", expr(f"{key} IS NOT NULL AND found IS NULL"))
            .drop("found")
        )
    return df


def _audit_key(table: Table, tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Check a table's own constraints and the foreign keys referencing it in one aggregation.

    Counting by key instead of joining pre-aggregates hot keys before the shuffle and remains
    correct when the key has duplicates.
    """
    children = [child for child in tables if table in child.parents]
    null_flags = [f"int({name} IS NULL) AS null_{name}" for name in table.not_null]
    indicators_df = tables[table].selectExpr(*table.key, "1 AS holders", *null_flags)
    for child in children:
        references_df = tables[child].selectExpr(*table.key, f"1 AS in_{child.name}")
        indicators_df = indicators_df.unionByName(
            references_df, allowMissingColumns=True
        )
    count_exprs = [
        expr(f"sum({name}) AS {name}")
        for name in indicators_df.columns
        if name not in table.key
    ]
    key_counts_df = indicators_df.groupBy(*table.key).agg(*count_exprs)

    key_col = table.key[-1]
    has_null_key = " OR ".join(f"{name} IS NULL" for name in table.key)
    rules = [
        (
            table,
            "primary_key",
            key_col,
            "holders",
            f"if(holders > 1 OR {has_null_key}, holders, 0)",
        ),
        *(
            (table, "not_null", name, "holders", f"null_{name}")
            for name in table.not_null
        ),
    ]
    for child in children:
        orphan_count = f"if(holders IS NOT NULL OR {has_null_key}, 0, in_{child.name})"
        rules.append((child, "foreign_key", key_col, f"in_{child.name}", orphan_count))
    result_structs = ", ".join(
        f"struct('{checked_table.export_name or checked_table.name}' AS table_name, '{rule}' AS rule,"
        f" '{name}' AS column_name, coalesce(sum({row_count}), 0) AS checked_rows,"
        f" coalesce(sum({violation_count}), 0) AS violations)"
        for checked_table, rule, name, row_count, violation_count in rules
    )
    return key_counts_df.selectExpr(f"array({result_structs}) AS findings").selectExpr(
        "inline(findings)"
    )
