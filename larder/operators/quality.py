"""Named quality rules: drop failing rows and count passes and failures.

A rule is a boolean column over the output columns. NULL counts as a
failure, so a rule keeps a row only when it is true.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_pass(rules: Mapping[str, Column]) -> Column:
    cond = F.lit(True)
    for rule in rules.values():
        cond = cond & F.coalesce(rule, F.lit(False))
    return cond


def expect_or_drop(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep the rows for which every rule is true.

    The verdict is computed next to the row's values and carried through a
    one-row ``inline`` generator before the filter. A plain ``filter`` would
    be pushed below the projection that derives the values, so every rule
    would re-run the parsing behind its column (one full JSON parse per rule);
    behind the generator each value is computed once per row.
    """
    verdict = all_pass(rules).alias("_passed")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns], verdict)
    return (df.select(F.inline(F.array(row)))
            .filter(F.col("_passed")).drop("_passed"))


def failed_rules(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Rows that fail a rule, with ``failed_rules``, the names of all they fail in alphabetical order.

    As in ``expect_or_drop``, a generator keeps the values from being derived twice.
    """
    failed = F.array_compact(F.array(*[
        F.when(~F.coalesce(rules[name], F.lit(False)), F.lit(name)) for name in sorted(rules)]))
    return df.select("*", F.explode(F.array(failed)).alias("failed_rules")).filter(F.size("failed_rules") > 0)


def expectation_metrics(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row per rule with ``passed`` and ``failed`` counts.

    All rules are counted in a single aggregation pass (partial counts per
    task, then one tiny final merge), then unpivoted to one row per rule.
    """
    aggs = []
    for name, rule in rules.items():
        aggs.append(F.count_if(F.coalesce(rule, F.lit(False))).alias(f"p_{name}"))
    aggs.append(F.count(F.lit(1)).alias("n"))
    counts = df.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"p_{name}").alias("passed"))
        for name in rules
    ])).alias("r")
    return counts.select(stack, "n").select(
        F.col("r.rule").alias("rule"),
        F.col("r.passed").cast("bigint").alias("passed"),
        (F.col("n") - F.col("r.passed")).cast("bigint").alias("failed"),
    )
