"""Invariant checks for queries without a single exact result. Checks are looked up by query name."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from slotwright.functions.keys import HOURLY_CELL, HOURLY_VARIABLE, ZONE_HOUR
from slotwright.queries.statements import has_statement, build_statement
from tests.brute_force import (
    assert_feasible,
    assert_saturated,
    solve_max_flow,
    find_components,
    sum_by_key,
)
from tests.helpers import (
    assert_same_rows,
    connect,
    fetch,
    index_by_key,
    get_values,
    fetch_named_query,
)
from tests.optimum import ReferenceModel

# Minimum sample size for a meaningful accuracy check.
MIN_SAMPLE_ROWS = 300
REAL_SLICES_SQL = """
    SELECT * REPLACE (coalesce(country, '0') AS country, coalesce(region, '0') AS region)
    FROM hourly_slices WHERE zone_id > 0 AND hour BETWEEN 0 AND 23
"""
ZONE_SUPPLY_SQL = f"""
    SELECT zone_id, hour, sum(forecast)::BIGINT AS forecast
    FROM (SELECT zone_id, hour, country, region, max(forecast) AS forecast
          FROM ({REAL_SLICES_SQL}) WHERE forecast > 0 GROUP BY ALL)
    GROUP BY ALL
"""
REQUEST_COUNTS_SQL = "SELECT zone_id, hour_start, max(requests) AS actual FROM zone_requests WHERE requests >= 0 GROUP BY ALL"


def check(name: str, rows: list[dict], data_dir: str) -> None:
    """Validate a query's rows against its SQL statement, falling back to its check function in this module."""
    database = connect(data_dir)
    if has_statement(name):
        assert_same_rows(rows, fetch_named_query(database, name))
    else:
        globals()[name](rows, database)


def zone_hour_plan_job(rows, database):
    _check_plan(
        rows,
        _fetch_zone_hour_variables(database),
        HOURLY_VARIABLE,
        ZONE_HOUR,
        ["remaining", "zone_hour_cap"],
    )


def zone_hour_plan_with_fill_targets(rows, database):
    zone_hour_plan_job(rows, database)
    model = ReferenceModel(
        _merge_amounts_into_variables(
            _fetch_zone_hour_variables(database), rows, HOURLY_VARIABLE
        ),
        reward=0,
    ).with_caps(ZONE_HOUR)
    zones = model.groups(["zone_id"])
    targets = index_by_key(
        fetch_named_query(database, "zone_fill_targets"), ["zone_id"]
    )
    for zone, target in targets.items():
        model.at_least(zones[zone], target["fill_target"], target["penalty"])
    cost = -model.value([row["buy_at_most"] for row in model.variables])
    total = _sum_column(rows)
    assert not rows or cost <= -1.05 * model.best_value()
    assert all(
        row["fill_target"] == targets.get((row["zone_id"],), {}).get("fill_target")
        for row in rows
    )
    for metrics in {get_values(row, ["fill_cost", "objective"]) for row in rows}:
        assert metrics == pytest.approx((cost, total - cost), rel=1e-9)


def allocate_until_saturated(rows, database):
    _check_reported_caps(rows, database)
    assert_saturated(rows, HOURLY_CELL)


def allocate_max_total(rows, database):
    _check_reported_caps(rows, database)
    max_flow, _ = solve_max_flow(rows, HOURLY_CELL)
    assert _sum_column(rows) == max_flow
    assert all(row["best_total"] == max_flow for row in rows)


def allocate_with_soft_targets(rows, database):
    _check_all_variables(rows, _build_hourly_model(rows, database), HOURLY_VARIABLE)


def allocate_configured_families(rows, database):
    model = ReferenceModel(
        _merge_amounts_into_variables(
            fetch_named_query(database, "decision_variables"), rows, HOURLY_VARIABLE
        )
    )
    variable_indices = {
        "|".join(map(str, get_values(row, HOURLY_VARIABLE))): index
        for index, row in enumerate(model.variables)
    }
    constraints = defaultdict(dict)
    for member in fetch_named_query(database, "configured_members"):
        constraint = get_values(
            member, ["family", "key_text", "sense", "bound", "penalty", "band"]
        )
        constraints[constraint][variable_indices[member["variable_key"]]] = member[
            "coefficient"
        ]
    for (_, _, sense, bound, penalty, band), members in constraints.items():
        if sense != ">=":
            model.at_most(members, bound * (1 + band), penalty or math.inf)
        if sense != "<=":
            model.at_least(members, bound * (1 - band), penalty)
    _check_all_variables(rows, model, HOURLY_VARIABLE)


def repair_draft_plan(rows, database):
    variables = [
        {
            **row,
            "draft_amount": row["amount"],
            "upper_bound": min(row["amount"], row["upper_bound"]),
        }
        for row in fetch_named_query(database, "drafted_variables")
    ]
    assert len(rows) == len(variables)
    allocation = _merge_amounts_into_variables(
        variables, rows, HOURLY_VARIABLE, ["draft_amount"]
    )
    assert_feasible(allocation, HOURLY_CELL)
    assert _sum_column(rows) >= 0.95 * solve_max_flow(variables, HOURLY_CELL)[0]
    cell_totals, campaign_totals = (
        sum_by_key(variables, key, "upper_bound")
        for key in (HOURLY_CELL, ["campaign_id"])
    )
    for row in allocation:
        within_cell_cap = cell_totals[get_values(row, HOURLY_CELL)] <= row["cell_cap"]
        if (
            within_cell_cap
            and campaign_totals[(row["campaign_id"],)] <= row["campaign_cap"]
        ):
            assert row["buy_at_most"] == row["upper_bound"]


def cap_shadow_prices(rows, database):
    prices = index_by_key(rows, ["family", "key_text"])
    variables = fetch_named_query(database, "decision_variables")
    seen_keys = set()
    dual_bound = sum(row["price"] * row["cap"] for row in rows)
    for variable in variables:
        cap_keys = ("cell", "|".join(map(str, get_values(variable, HOURLY_CELL)))), (
            "campaign",
            str(variable["campaign_id"]),
        )
        assert [prices[key]["cap"] for key in cap_keys] == [
            variable["cell_cap"],
            variable["campaign_cap"],
        ]
        dual_bound += variable["upper_bound"] * max(
            0, 1 - sum(prices[key]["price"] for key in cap_keys)
        )
        seen_keys.update(cap_keys)
    assert seen_keys == set(prices)
    assert all(
        0 <= row["price"] <= 1
        and row["implied_bound"] == pytest.approx(dual_bound, rel=1e-12)
        for row in rows
    )
    assert dual_bound <= 1.02 * solve_max_flow(variables, HOURLY_CELL)[0]


def plan_optimality_gap(rows, database):
    [row] = rows
    max_flow, _ = solve_max_flow(
        fetch_named_query(database, "decision_variables"), HOURLY_CELL
    )
    assert row["bought"] == _sum_column(
        fetch_named_query(database, "allocate_refill_rounds")
    )
    assert row["supply_bound"] == _sum_column(
        fetch_named_query(database, "cell_supply_caps"), "cell_cap"
    )
    assert row["demand_bound"] == _sum_column(
        fetch_named_query(database, "campaign_caps_and_targets"), "campaign_cap"
    )
    assert (
        max_flow
        <= row["upper_bound"]
        <= min(1.02 * max_flow, row["supply_bound"], row["demand_bound"])
    )
    assert row["gap"] == pytest.approx(
        1 - row["bought"] / row["upper_bound"] if max_flow else 0
    )


def oversold_campaigns(rows, database):
    max_flow, oversold_ids = solve_max_flow(
        fetch_named_query(database, "decision_variables"), HOURLY_CELL
    )
    campaigns = fetch_named_query(database, "campaign_caps_and_targets")
    unmet_demand = _sum_column(campaigns, "campaign_cap") - max_flow
    expected = [
        {
            **row,
            "oversold": row["campaign_id"] in oversold_ids,
            "unmet_total": unmet_demand,
        }
        for row in campaigns
    ]
    assert_same_rows(
        rows, expected, ["campaign_id", "campaign_cap", "oversold", "unmet_total"]
    )


def independent_subproblems(rows, database):
    active_variables = [
        row
        for row in fetch_named_query(database, "decision_variables")
        if row["upper_bound"] and row["cell_cap"]
    ]
    campaign_by_cell = {
        get_values(row, HOURLY_CELL): row["campaign_id"] for row in active_variables
    }
    component_ids = find_components(
        (row["campaign_id"], campaign_by_cell[get_values(row, HOURLY_CELL)])
        for row in active_variables
    )
    sizes = {
        "group_campaigns": Counter(component_ids.values()),
        "group_cells": Counter(
            component_ids[campaign] for campaign in campaign_by_cell.values()
        ),
        "group_variables": Counter(
            component_ids[row["campaign_id"]] for row in active_variables
        ),
    }
    expected = [
        {
            "campaign_id": campaign,
            "group_id": component,
            **{name: counts[component] for name, counts in sizes.items()},
        }
        for campaign, component in component_ids.items()
    ]
    assert_same_rows(rows, expected)


def write_plan_bundles(rows, database):
    slices = fetch(database, "SELECT DISTINCT *, -1 AS strategy_id FROM plan_archive")
    assert_same_rows(rows, slices, list(slices[0]) if slices else None)
    bundle_sizes = Counter(row["bundle_id"] for row in rows)
    assert all(
        row["bundle_size"] == bundle_sizes[row["bundle_id"]] <= 10 for row in rows
    )
    bundles_per_plan = Counter(
        plan
        for plan, _ in {get_values(row, ["published_at", "bundle_id"]) for row in rows}
    )
    assert bundles_per_plan.total() == len(bundle_sizes)
    assert bundles_per_plan == {
        plan: math.ceil(size / 10)
        for plan, size in Counter(r["published_at"] for r in rows).items()
    }


def approx_campaign_overlap(rows, database):
    exact_sql = f"""
        WITH inventory AS (
            SELECT *, count(*) OVER (PARTITION BY campaign_id) AS size
            FROM (SELECT DISTINCT zone_id, hour, country, region, campaign_id FROM ({REAL_SLICES_SQL}))
        )
        SELECT a.campaign_id, b.campaign_id, count(*) / (a.size + b.size - count(*))
        FROM inventory AS a JOIN inventory AS b USING (zone_id, hour, country, region)
        WHERE a.campaign_id < b.campaign_id GROUP BY 1, 2, a.size, b.size
    """
    jaccard = {
        (left_id, right_id): similarity
        for left_id, right_id, similarity in database.sql(exact_sql).fetchall()
    }
    estimates = index_by_key(rows, ["campaign_id", "rival_id"])
    assert {pair for pair, similarity in jaccard.items() if similarity >= 0.3} <= set(
        estimates
    )
    assert all(
        jaccard[pair] >= 0.2 and abs(jaccard[pair] - row["overlap_share"]) < 0.05
        for pair, row in estimates.items()
    )


def approx_model_size(rows, database):
    exact_sql = f"""
        SELECT coalesce(hour, -1) AS hour, count(*) AS slice_rows, count(DISTINCT zone_id) AS zones,
               count(DISTINCT campaign_id) AS campaigns, count(DISTINCT ({", ".join(HOURLY_CELL)})) AS cells,
               count(DISTINCT ({", ".join(HOURLY_VARIABLE)})) AS variables
        FROM ({REAL_SLICES_SQL}) GROUP BY ROLLUP (hour) HAVING count(*) > 0
    """
    expected = fetch(database, exact_sql)
    estimates = index_by_key(rows, ["hour"])
    assert_same_rows(rows, expected, ["hour", "slice_rows"])
    assert all(
        estimates[(row["hour"],)] == pytest.approx(row, rel=0.05, abs=2)
        for row in expected
    )


def approx_zone_supply_quantiles(rows, database):
    supply_by_hour = defaultdict(list)
    for zone in fetch(database, ZONE_SUPPLY_SQL):
        supply_by_hour[zone["hour"]].append(zone["forecast"])
    assert set(index_by_key(rows, ["hour", "percent"])) == {
        (hour, percent) for hour in supply_by_hour for percent in (25, 50, 75)
    }
    for row in rows:
        values = supply_by_hour[row["hour"]]
        assert row["zones"] == len(values) and row["supply"] in values
        assert (
            sum(value < row["supply"] for value in values)
            <= (row["percent"] + 1) * len(values) / 100
        )
        assert (
            sum(value <= row["supply"] for value in values)
            >= (row["percent"] - 1) * len(values) / 100
        )


def learn_kpi_forecast(rows, database):
    examples_sql = """
        SELECT zone_id, hour, campaign_id, banner_id, max(kpi_forecast) FILTER (kpi_forecast > 0) AS label,
               (zone_id::HUGEINT + banner_id) % 5 = 0 AS held_out
        FROM hourly_slices WHERE zone_id > 0 AND hour IS NOT NULL AND kpi_type IN ('CTR', 'Interaction') GROUP BY ALL
    """
    assert_same_rows(
        rows,
        fetch(database, examples_sql),
        [*ZONE_HOUR, "campaign_id", "banner_id", "label", "held_out"],
    )
    assert all(0 < row["predicted"] < math.inf for row in rows)
    train_log_labels = defaultdict(list)
    for row in rows:
        if row["label"] and not row["held_out"]:
            train_log_labels[row["campaign_id"]].append(math.log(row["label"]))
    baseline = {
        campaign: fmean(log_labels) for campaign, log_labels in train_log_labels.items()
    }
    scored = [
        row
        for row in rows
        if row["label"] and row["held_out"] and row["campaign_id"] in baseline
    ]
    _check_accuracy(
        [
            (math.log(r["label"]), math.log(r["predicted"]), baseline[r["campaign_id"]])
            for r in scored
        ],
        0.7,
    )


def learn_zone_traffic(rows, database):
    expected_sql = f"""
        WITH counts AS ({REQUEST_COUNTS_SQL})
        SELECT wanted.*, today.actual, earlier.actual AS day_before
        FROM (
            SELECT zone_id, TIMESTAMPTZ '2025-03-11' + to_hours(unnest(range(24))) AS hour_start
            FROM (SELECT DISTINCT zone_id FROM counts WHERE hour_start < TIMESTAMPTZ '2025-03-11')
        ) AS wanted
        LEFT JOIN counts AS today USING (zone_id, hour_start)
        LEFT JOIN counts AS earlier
            ON earlier.zone_id = wanted.zone_id AND earlier.hour_start = wanted.hour_start - INTERVAL 24 HOURS
    """
    key = ["zone_id", "hour_start"]
    expected = fetch(database, expected_sql)
    predictions = index_by_key(rows, key)
    assert_same_rows(rows, expected, [*key, "actual"])
    assert all(0 <= row["predicted"] < math.inf for row in rows)
    scored = [
        (
            row["actual"],
            predictions[get_values(row, key)]["predicted"],
            row["day_before"],
        )
        for row in expected
    ]
    _check_accuracy(
        [tuple(map(math.log1p, values)) for values in scored if None not in values], 0.9
    )


def check_forecast_correction_accuracy(rows, database):
    expected_sql = f"""
        SELECT supply.*, actual FROM ({ZONE_SUPPLY_SQL}) AS supply LEFT JOIN ({REQUEST_COUNTS_SQL}) AS counts
            ON counts.zone_id = supply.zone_id AND hour_start = TIMESTAMPTZ '2025-03-12' + to_hours(hour)
    """
    assert_same_rows(
        rows, fetch(database, expected_sql), [*ZONE_HOUR, "forecast", "actual"]
    )
    assert all(0 <= row["corrected"] < math.inf for row in rows)
    scored = [
        get_values(row, ["actual", "corrected", "forecast"])
        for row in rows
        if row["hour"] >= 6
    ]
    _check_accuracy(
        [tuple(map(math.log1p, values)) for values in scored if None not in values], 0.8
    )


def _sum_column(rows, column: str = "buy_at_most") -> int:
    return sum(row[column] for row in rows)


def _merge_amounts_into_variables(variables, rows, key, compare_cols=()) -> list[dict]:
    """Left-join the rows' amounts onto the variables. Each row must match a variable and agree on ``compare_cols``."""
    variables_by_key = index_by_key(variables, key)
    rows_by_key = index_by_key(rows, key)
    assert all(
        get_values(row, compare_cols)
        == get_values(variables_by_key[row_key], compare_cols)
        for row_key, row in rows_by_key.items()
    )
    return [
        {**row, "buy_at_most": rows_by_key.get(row_key, {}).get("buy_at_most", 0)}
        for row_key, row in variables_by_key.items()
    ]


def _check_plan(
    rows, variables, key, cell, compare_cols=(), min_optimality_ratio: float = 0.95
) -> None:
    assert all(row["buy_at_most"] > 0 for row in rows)
    assert_feasible(
        _merge_amounts_into_variables(variables, rows, key, compare_cols), cell
    )
    assert (
        _sum_column(rows) >= min_optimality_ratio * solve_max_flow(variables, cell)[0]
    )


def _check_hourly_fields(rows, database) -> None:
    _check_slice_ids(rows)
    key = (*HOURLY_VARIABLE, "is_programmatic")
    source_sql = f"""
        SELECT CASE WHEN is_programmatic THEN -2 ELSE zone_id END AS zone_id, {", ".join(key[1:])},
               max(weight) AS weight, max(kpi_type) AS kpi_type, max(kpi_forecast) AS score
        FROM ({build_statement("prepare_hourly_slices")}) GROUP BY ALL
    """
    source_by_key = index_by_key(fetch(database, source_sql), key)
    for row in rows:
        source = source_by_key[get_values(row, key)]
        score = source["score"]
        capped_score = {
            "CTR": min(0.99, score),
            "Interaction": min(0.99, score / 0.01),
        }.get(source["kpi_type"], score)
        assert get_values(row, ["weight", "kpi_type", "kpi_score"]) == (
            source["weight"],
            source["kpi_type"],
            capped_score,
        )


def _check_predicates(rows, database) -> None:
    _check_slice_ids(rows)
    database.execute(
        "CREATE OR REPLACE VIEW window_plan_rows AS SELECT * FROM window_slices"
    )
    key = ["zone_id", "dma", "country", "region"]
    expected = index_by_key(fetch_named_query(database, "targeting_predicates"), key)
    assert all(
        row["predicates"] == expected[get_values(row, key)]["predicates"]
        for row in rows
    )


def _fetch_zone_hour_variables(database) -> list[dict]:
    variables_sql = f"""
        WITH real_slices AS (SELECT * FROM ({build_statement("filled_hourly_slices")}) WHERE zone_id > 0),
        totals AS (
            SELECT campaign_id, sum(lifetime_impressions) AS lifetime, sum(today_impressions) AS today
            FROM (SELECT DISTINCT campaign_id, banner_id, COLUMNS('^(lifetime|today)_') FROM real_slices)
            GROUP BY ALL
        ), caps AS (
            SELECT zone_id, hour, greatest(0, sum(forecast))::BIGINT AS zone_hour_cap
            FROM (SELECT DISTINCT zone_id, hour, country, region, forecast FROM real_slices) GROUP BY ALL
        )
        SELECT *, remaining AS upper_bound, zone_hour_cap AS cell_cap,
               max(remaining) OVER (PARTITION BY campaign_id) AS campaign_cap
        FROM (
            SELECT {", ".join(HOURLY_VARIABLE)}, zone_hour_cap, max(greatest(0,
                CASE WHEN skip_daily_goal THEN units - lifetime ELSE needed_daily_quota - today END
            ))::BIGINT AS remaining
            FROM real_slices JOIN totals USING (campaign_id) JOIN caps USING (zone_id, hour) GROUP BY ALL
        )
    """
    return fetch(database, variables_sql)


def _check_slice_ids(rows) -> None:
    assert {row["slice_id"] for row in rows} == {
        f"{index}_1741770000" for index in range(len(rows))
    }


def _check_reported_caps(rows, database) -> None:
    compare_cols = [*HOURLY_VARIABLE, "upper_bound", "cell_cap", "campaign_cap"]
    assert_same_rows(
        rows, fetch_named_query(database, "decision_variables"), compare_cols
    )
    assert_feasible(rows, HOURLY_CELL)


def _build_hourly_model(rows, database) -> ReferenceModel:
    model = ReferenceModel(
        _merge_amounts_into_variables(
            fetch_named_query(database, "decision_variables"), rows, HOURLY_VARIABLE
        )
    ).with_caps(HOURLY_CELL)
    for name, key, column in (
        ("zone_hour_caps_and_targets", ZONE_HOUR, "fill_target"),
        ("campaign_caps_and_targets", ["campaign_id"], "pacing_target"),
    ):
        groups = model.groups(key)
        for row in fetch_named_query(database, name):
            if row["target_active"]:
                model.at_least(
                    groups[get_values(row, key)], row[column], row["penalty"]
                )
    for row in fetch_named_query(database, "kpi_goal_tiers"):
        _add_tier_constraint(
            model, groups[row["campaign_id"],], row["tier_goal"], row["penalty"] or 0
        )
    return model


def _add_tier_constraint(
    model: ReferenceModel, members, goal: float, penalty: float
) -> None:
    scores = {index: model.variables[index]["kpi_score"] for index in members}
    model.at_least(
        {index: score - goal for index, score in scores.items() if score is not None},
        0,
        penalty,
    )


def _check_all_variables(rows, model: ReferenceModel, key) -> None:
    assert_same_rows(rows, model.variables, [*key, "upper_bound"])
    _check_objective(rows, model)


def _check_enforced(rows, model: ReferenceModel, cell) -> None:
    _check_objective(rows, model)
    assert_saturated(
        model.variables, cell, lambda variable: variable["kpi_score"] is None
    )


def _check_objective(rows, model: ReferenceModel) -> None:
    if not model.variables:
        return
    assert all(0 <= row["buy_at_most"] <= row["upper_bound"] for row in model.variables)
    value = model.value([row["buy_at_most"] for row in model.variables])
    baseline = model.value(0 * model.upper)
    assert all(
        objective == pytest.approx(value, rel=1e-9)
        for objective in {row["objective"] for row in rows}
    )
    assert value - baseline >= 0.95 * (
        model.best_value() - baseline
    ), "less than 95% of the best gain"


def _check_accuracy(
    scored: list[tuple[float, float, float]], max_error_ratio: float
) -> None:
    """Given (actual, predicted, baseline) tuples, assert model MAE is at most ``max_error_ratio`` times baseline MAE."""
    if len(scored) >= MIN_SAMPLE_ROWS:
        model_mae, baseline_mae = (
            fmean(abs(values[index] - values[0]) for values in scored)
            for index in (1, 2)
        )
        assert model_mae <= max_error_ratio * baseline_mae
