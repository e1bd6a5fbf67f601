"""Targeting rules and the JSON predicates they compile to.

A rule is ``-1`` (wildcard), a single value or a comma-separated list; a ``!`` negates it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotwright.functions.keys import ANY_VALUE, RULES

FEATURE_PREFIX = "body.features."
INTEGER_ITEM = r"\A *[+-]?[0-9]{1,18} *\z"


def rules_or_any() -> dict[str, Column]:
    """Return the rule columns with nulls replaced by the wildcard."""
    return {name: F.coalesce(name, F.lit(ANY_VALUE)) for name in RULES}


def is_negated(rule: Column) -> Column:
    return rule.contains("!")


def rule_items(rule: Column) -> Column:
    """Split a rule into its values, preserving order, duplicates, whitespace and empty items."""
    return F.split(F.btrim(rule, F.lit("!")), ",")


def build_predicates() -> Column:
    """Build a slice's ad server predicate as compact JSON, with one term for its zone and one per rule."""
    terms = [
        _rule_to_json(name, F.col(name).cast("string")) for name in ("zone_id", *RULES)
    ]
    return F.concat(F.lit('{"AND":['), F.concat_ws(",", *terms), F.lit("]}"))


def _rule_to_json(name: str, rule: Column) -> Column:
    """Compile a rule to a JSON term, or null if the rule is a wildcard."""
    items = rule_items(rule)
    items_json = F.when(
        F.forall(items, lambda item: item.rlike(INTEGER_ITEM)),
        F.to_json(items.try_cast("array<bigint>")),
    ).otherwise(F.to_json(items))
    field = f'"{FEATURE_PREFIX}{name}"'
    comparison = F.when(
        rule.contains(","),
        F.concat(F.lit(f'{{"in":[{field},'), items_json, F.lit("]}")),
    )
    # For a single item, strip the array's opening bracket and reuse its closing bracket to end the operand list.
    comparison = comparison.otherwise(
        F.concat(F.lit(f'{{"==":[{field},'), F.substr(items_json, F.lit(2)), F.lit("}"))
    )
    prefix, suffix = (
        F.when(is_negated(rule), text).otherwise("") for text in ('{"!":[', "]}")
    )
    return F.when(rule != ANY_VALUE, F.concat(prefix, comparison, suffix))
