"""Count the window cells in each zone that could sell the same traffic, avoiding most pairwise comparisons.

A rule is *open* if it allows all but a few values (a denylist), and *closed* if it allows only those it lists
(an allowlist). By default, two rules are assumed to overlap if either is open or they are identical. Cells are
counted by rule id and rule type, so a cell's baseline overlap count is the sum of a few of these counts.

All exceptions involve a shared item: different closed rules overlap if they share one, and an open rule is
disjoint from a closed rule if it excludes all of its items. Each cell pair is corrected once, at its first
feature with an exception: earlier features are matched through the counts, and later ones are compared directly.
Corrections are never cross-joined with each other, so every step is at most quadratic.

Items listed by only one rule in a zone cannot cause an exception. They are dropped first, and cells that
become equivalent are grouped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.keys import ANY_VALUE, WINDOW_CELL, ZONE_WINDOW
from slotwright.functions.numbers import int_div, sum_or_zero
from slotwright.functions.targeting import is_negated, rule_items
from slotwright.scale.joins import join_lookup, join_many_to_many
from slotwright.storage.scratch import materialize

# Country has low cardinality, so its lists share items most often. It goes last, when no features remain to compare.
FEATURES = ("dma", "region", "country")
OPEN, CLOSED = 0, 1
RULE_KEY = ["zone_id", "feature", "id"]


def count_overlapping_cells(prepared: DataFrame) -> DataFrame:
    """Count each real zone's ``cells``, ``overlapping_pairs`` and cells with at least one overlap."""
    cells = materialize(
        _group_equivalent_cells(
            prepared.filter(F.col("zone_id") > 0).select(*WINDOW_CELL).distinct()
        )
    )
    labeled_cells = _expand_by_feature(
        cells, closed=lambda rule: F.array(F.lit(CLOSED), rule["id"]), opened=[OPEN]
    )
    counts = materialize(
        labeled_cells.groupBy(*RULE_KEY, "labels", "rest", "first_hour", "last_hour")
        .agg(F.sum("copies"))
        .toDF(*RULE_KEY, "labels", "other_rest", "other_first", "other_last", "count")
    )
    probes = _expand_by_feature(
        cells,
        closed=lambda rule: F.array(F.lit(OPEN), rule["id"]),
        opened=[OPEN, CLOSED],
    )
    corrections = join_many_to_many(
        probes, materialize(_find_overlap_corrections(cells)), RULE_KEY, by="cell_no"
    )
    probes = materialize(
        probes.filter(F.col("feature") == len(FEATURES))
        .withColumn("sign", F.lit(1))
        .unionByName(corrections.withColumn("id", F.col("other_id")).drop("other_id"))
    )

    cell_count = F.col("copies")
    overlap_count = F.col("partners")
    return (
        join_many_to_many(probes, counts, [*RULE_KEY, "labels"], by="cell_no")
        .filter("other_first <= last_hour AND first_hour <= other_last")
        .filter(
            F.forall(
                F.zip_with("rest", "other_rest", _rules_overlap),
                lambda overlaps: overlaps,
            )
        )
        .groupBy("zone_id", "cell_no", "copies")
        .agg((F.sum(F.col("sign") * F.col("count")) - 1).alias("partners"))
        .groupBy("zone_id")
        .agg(
            F.sum(cell_count).alias("cells"),
            int_div(F.sum(cell_count * overlap_count), 2).alias("overlapping_pairs"),
            sum_or_zero(F.when(overlap_count > 0, cell_count)).alias(
                "overlapping_cells"
            ),
        )
    )


def _group_equivalent_cells(cells: DataFrame) -> DataFrame:
    """Group cells by zone, window and normalized ``rules``, with the group size in ``copies``.

    Each rule has an ``id``, ``is_closed``, its ``shared`` items and ``has_own`` (closed with unshared items).
    """
    rule_text = F.col("text")
    items = F.when(
        rule_text != ANY_VALUE, F.sort_array(F.array_distinct(rule_items(rule_text)))
    )
    cell_rules = materialize(
        cells.select("*", F.posexplode(F.array(*FEATURES)).alias("feature", "text"))
        .withColumns(
            {
                "is_closed": (rule_text != ANY_VALUE) & ~is_negated(rule_text),
                "items": items,
            }
        )
        .withColumn("id", F.xxhash64("is_closed", "items"))
    )
    exploded_items = cell_rules.select(
        *RULE_KEY, "is_closed", F.explode_outer("items").alias("item")
    ).distinct()
    item_key = ["zone_id", "feature", "item"]
    is_shared = F.col("count") > 1
    rules = (
        join_lookup(exploded_items, exploded_items.groupBy(*item_key).count(), item_key)
        .groupBy(*RULE_KEY, "is_closed")
        .agg(
            F.sort_array(F.collect_list(F.when(is_shared, F.col("item")))).alias(
                "shared"
            ),
            (F.col("is_closed") & (F.count_if(~is_shared) > 0)).alias("has_own"),
        )
    )
    # A closed rule with no shared items is disjoint from all other closed rules, so it must keep its own id.
    is_disjoint = F.col("is_closed") & (F.size("shared") == 0)
    canonical_id = F.when(is_disjoint, F.col("id")).otherwise(
        F.xxhash64("is_closed", "shared", "has_own")
    )
    rule = F.struct(
        "feature", canonical_id.alias("id"), "is_closed", "shared", "has_own"
    )
    return (
        join_lookup(cell_rules.drop("is_closed"), rules, RULE_KEY)
        .groupBy(*WINDOW_CELL)
        .agg(F.sort_array(F.collect_list(rule)).alias("rules"))
        .groupBy(*ZONE_WINDOW, "rules")
        .agg(F.count("*").alias("copies"))
        .withColumn("cell_no", F.monotonically_increasing_id())
    )


def _expand_by_feature(
    cells: DataFrame, closed: Callable[[Column], Column], opened: list[int]
) -> DataFrame:
    """Explode cells by ``feature`` index, including one past the last feature.

    Each row has the hashed ``labels`` of earlier rules, the current rule's ``id`` and the later rules in ``rest``.
    """
    feature = F.col("feature")
    expanded = cells.withColumn(
        "feature", F.explode(F.sequence(F.lit(0), F.lit(len(FEATURES))))
    )
    for index, name in enumerate(FEATURES):
        rule = F.col("rules")[index]
        labels = F.when(rule["is_closed"], closed(rule)).otherwise(F.lit(opened))
        expanded = expanded.withColumn(
            name, F.explode_outer(F.when(index < feature, labels))
        )
    return expanded.select(
        *(*ZONE_WINDOW, "cell_no", "copies", "feature"),
        F.xxhash64(*FEATURES).alias("labels"),
        F.coalesce(F.get("rules", feature)["id"], F.lit(0)).alias("id"),
        F.slice("rules", feature + 2, len(FEATURES)).alias("rest"),
    )


def _find_overlap_corrections(cells: DataFrame) -> DataFrame:
    """Find rule pairs that the baseline overlap count misses (``sign`` 1) or wrongly includes (``sign`` -1)."""
    rules = cells.select("zone_id", F.inline("rules")).distinct()
    required_exclusions = F.when(
        F.col("is_closed") & ~F.col("has_own"), F.size("shared")
    ).alias("needed")
    items = rules.select(
        "zone_id",
        "feature",
        F.explode("shared").alias("item"),
        "id",
        "is_closed",
        required_exclusions,
    )
    other_items = items.toDF(
        "zone_id", "feature", "item", "other_id", "other_closed", "other_needed"
    )
    sign = F.expr(
        "CASE WHEN is_closed AND other_closed THEN 1 WHEN count IN (needed, other_needed) THEN -1 END"
    )
    return (
        join_many_to_many(items, other_items, ["zone_id", "feature", "item"], by="id")
        .filter("id != other_id AND (is_closed OR other_closed)")
        .groupBy(
            *RULE_KEY, "is_closed", "needed", "other_id", "other_closed", "other_needed"
        )
        .count()
        .select(*RULE_KEY, "other_id", sign.alias("sign"))
        .dropna()
    )


def _rules_overlap(rule: Column, other: Column) -> Column:
    def has_allowed_item(closed: Column, opened: Column) -> Column:
        return closed["has_own"] | (
            F.size(F.array_except(closed["shared"], opened["shared"])) > 0
        )

    has_common_item = (rule["id"] == other["id"]) | F.arrays_overlap(
        rule["shared"], other["shared"]
    )
    return (
        F.when(rule["is_closed"] & other["is_closed"], has_common_item)
        .when(rule["is_closed"], has_allowed_item(rule, other))
        .when(other["is_closed"], has_allowed_item(other, rule))
        .otherwise(True)
    )
