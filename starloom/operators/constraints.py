"""Validation of NOT NULL and UNIQUE constraints, which Parquet cannot enforce by itself.

All rules for a table are checked in one scan and one shuffle. Each row emits one weighted entry per
key rule, and a key is valid if its weights sum to exactly 1. A row with a null in a NOT NULL column
also emits a zero-weight entry, which always counts as a violation.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starloom.model import Dimension, Table


class ConstraintError(ValueError):
    """Raised when an entire batch is rejected. `violations` maps each violated rule to its count."""

    def __init__(self, table: Table, violations: dict[str, int]):
        self.violations = violations
        details = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violations.items())
        )
        super().__init__(f"{table.name} refuses the batch: {details}")


class _KeyRule(NamedTuple):
    name: str
    key: tuple[str, ...]
    weight: str = "1"


def enforce_constraints(
    df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> None:
    """Raise `ConstraintError` if `df` violates a rule of `table` or shares an identity key with `existing_df`."""
    if not table.not_null:
        return
    key_rules = _build_key_rules(table)
    rule_names = [rule.name for rule in key_rules] + [
        f"null {column}" for column in table.not_null
    ]
    entries = _explode_constraint_entries(df, key_rules, table.not_null)
    violations = (
        entries.groupBy(*entries.drop("_weight").columns)
        .agg(expr("sum(_weight) AS _weight"), expr("count(*) AS _claims"))
        .where("_weight != 1")
        .selectExpr("_rule", f"if(_rule < {len(key_rules)}, 1, _claims) AS offences")
    )
    if existing_df is not None:
        key_conflicts = existing_df.join(df, list(table.identity), "left_semi")
        violations = violations.union(
            key_conflicts.select(lit(len(rule_names)), lit(1))
        )
        rule_names.append(f"already stored {', '.join(table.identity)}")
    violation_counts = violations.groupBy("_rule").sum("offences").collect()
    if violation_counts:
        raise ConstraintError(
            table,
            {rule_names[rule_index]: count for rule_index, count in violation_counts},
        )


def _build_key_rules(table: Table) -> list[_KeyRule]:
    keys = [table.identity, (table.surrogate_key,)]
    rules = [_KeyRule(f"repeated {', '.join(key)}", key) for key in keys if any(key)]
    if isinstance(table, Dimension):
        rules.append(
            _KeyRule(
                "not one current version", (table.business_key,), "int(is_current)"
            )
        )
    return rules


def _explode_constraint_entries(
    df: DataFrame, key_rules: list[_KeyRule], not_null_columns: tuple[str, ...]
) -> DataFrame:
    """Return one row per constraint entry. `_rule` indexes the key rules, then the NOT NULL columns."""
    key_columns = sorted({column for rule in key_rules for column in rule.key})

    def build_entry(rule_index: int | str, key: tuple[str, ...], weight: str) -> str:
        key_fields = [
            f"if({column in key}, {column}, NULL) AS {column}" for column in key_columns
        ]
        fields = ", ".join(
            [f"{rule_index} AS _rule", f"{weight} AS _weight", *key_fields]
        )
        return f"struct({fields})"

    entries = [
        build_entry(index, rule.key, rule.weight)
        for index, rule in enumerate(key_rules)
    ]
    null_cases = " ".join(
        f"WHEN {column} IS NULL THEN {index}"
        for index, column in enumerate(not_null_columns, len(key_rules))
    )
    entries.append(build_entry(f"CASE {null_cases} END", key=(), weight="0"))
    return df.selectExpr(f"inline(array({', '.join(entries)}))").where(
        "_rule IS NOT NULL"
    )
