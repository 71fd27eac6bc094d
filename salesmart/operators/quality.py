"""Named data-quality rules: measured on every row, never used to drop rows.

A rule is a name and a SQL predicate over typed bronze rows.  A row passes
when the predicate is true; NULL counts as a failure.  Rules are evaluated by
Spark's own expression engine (``F.expr``), in one pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# The five rules on typed bronze rows.  A blank id passes rule 1: only NULL
# fails it.
SALES_RULES: dict[str, str] = {
    "rule1": "Order_ID IS NOT NULL",
    "rule2": "SKU IS NOT NULL",
    "rule3": "Date IS NOT NULL",
    "rule4": "Qty IS NOT NULL AND Qty > 0",
    "rule5": "Amount IS NOT NULL AND Amount > 0",
}


def rule_passes(rules: Mapping[str, str]) -> dict[str, Column]:
    """One never-NULL boolean column per rule, true where it holds."""
    return {name: F.coalesce(F.expr(pred), F.lit(False)) for name, pred in rules.items()}


def flag_rows(df: DataFrame, rules: Mapping[str, str] = SALES_RULES) -> DataFrame:
    """Add one pass/fail flag column per rule."""
    return df.withColumns(rule_passes(rules))


def failed_rule_names(rules: Mapping[str, str] = SALES_RULES) -> Column:
    """An array with the names of the rules a row breaks, in rule order."""
    passes = rule_passes(rules)
    return F.array_compact(F.array(
        *[F.when(~ok, F.lit(name)) for name, ok in passes.items()]))


def rule_counts(rules: Mapping[str, str] = SALES_RULES) -> list[Column]:
    """Aggregates with the rows that pass and fail each rule.

    They serve an aggregation as well as ``DataFrame.observe``, which takes them
    while rows are on their way to a table; see :func:`observed_counts`.
    """
    return [F.count_if(met).alias(f"{rule}__{name}") for rule, ok in rule_passes(rules).items()
            for name, met in (("passed", ok), ("failed", ~ok))]


def observed_counts(row: Row, rules: Mapping[str, str] = SALES_RULES) -> dict[str, tuple[int, int]]:
    """Passed and failed rows by rule, from one observed row of :func:`rule_counts`."""
    return {rule: (row[f"{rule}__passed"], row[f"{rule}__failed"]) for rule in rules}


def rule_metrics(df: DataFrame, rules: Mapping[str, str] = SALES_RULES,
                 group_by: Sequence[str] = ()) -> DataFrame:
    """Passed and failed counts per rule (and per group, if given).

    One aggregation computes every rule at once (partial aggregation on the
    map side); the result is then unpivoted to one row per rule.
    """
    wide = df.groupBy(*group_by).agg(*rule_counts(rules))
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"),
                 F.col(f"{name}__passed").alias("passed"),
                 F.col(f"{name}__failed").alias("failed"))
        for name in rules]))
    return (wide.select(*group_by, stacked.alias("__m"))
                .select(*group_by, "__m.rule", "__m.passed", "__m.failed"))
