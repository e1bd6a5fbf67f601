"""End-to-end CLI tests that check output files and exit codes. All input slices are synthetic."""

from __future__ import annotations

import csv
import json
import re

import pytest

from slotwright.cli import COMMANDS, main, parse_arguments
from slotwright.sources.schemas import HOURLY_COLUMNS, POSITIONAL_LAYOUTS
from tests.helpers import SimulatedJobFailure, stopping_at_rename
from tests.odd_tables import NINE_AM_EPOCH, BASE_SLICE, to_tsv_line

SLICES = [{**BASE_SLICE, "zone_id": zone} for zone in range(2, 14)]


@pytest.fixture
def job(spark, tmp_path):
    """Provide a function that runs a job from ``tmp_path/in`` to ``tmp_path/out`` as of 09:00 and returns its exit code."""

    def run(name: str, *options) -> int:
        run_time_args = (
            ["--run-time", NINE_AM_EPOCH] if "--run-time" in COMMANDS[name][1] else []
        )
        arguments = [
            name,
            "--input",
            tmp_path / "in",
            "--output",
            tmp_path / "out",
            *run_time_args,
            *options,
        ]
        return main(list(map(str, arguments)), spark)

    return run


def write_input_slices(
    tmp_path, slices, layout: str, file_name: str = "part-0", columns=HOURLY_COLUMNS
) -> None:
    columns = POSITIONAL_LAYOUTS.get(layout, columns)
    lines = ["\t".join(columns)] * (layout == "header") + [
        to_tsv_line(row, columns) for row in slices
    ]
    (tmp_path / "in").mkdir(exist_ok=True)
    (tmp_path / "in" / file_name).write_text("\n".join(lines) + "\n")
    (tmp_path / "in" / "empty").write_text("")


def read_bundles(output_dir) -> list[dict]:
    return [
        json.loads(line)
        for part in output_dir.glob("plan.json/part-*")
        for line in part.read_text().splitlines()
    ]


def table(output_dir, delimiter: str = "\t") -> list[dict]:
    parts = [part.read_text().splitlines() for part in output_dir.glob("part-*")]
    return [
        row for lines in parts for row in csv.DictReader(lines, delimiter=delimiter)
    ]


def report(output_dir) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def read_results(path) -> dict[str, str]:
    return dict(line.split("\t") for line in path.read_text().splitlines()[1:])


def test_hourly_plan_is_published_to_both_paths_and_overwritten_on_rerun(job, tmp_path):
    programmatic = {"campaign_id": 2, "banner_id": 20, "is_programmatic": True}
    overrides = [{"zone_id": -1}, programmatic, {"hour": 3}, {"forecast": "many"}]
    write_input_slices(
        tmp_path,
        [*SLICES, *[BASE_SLICE | override for override in overrides]],
        "header",
    )
    assert (
        job(
            "plan-hours", "--format", "tsv", "--strategy-id", 12, "--default-share", 0.5
        )
        == 0
    )
    plan_dirs = [
        tmp_path / "out" / name / "plan" for name in ("current", "2025_03_12_09")
    ]
    for plan_dir in plan_dirs:
        bundle_sizes = [
            (bundle["buying_strategy_id"], len(bundle["slices"]))
            for bundle in read_bundles(plan_dir)
        ]
        assert sorted(bundle_sizes) == [(12, 4), (12, 10)]
        allocation_by_zone = {
            int(row["zone_id"]): int(row["buy_at_most"])
            for row in table(plan_dir / "plan.tsv")
        }
        assert allocation_by_zone == {
            -2: -1,
            -1: 500,
            **dict.fromkeys(range(2, 14), 30),
        }
    metrics = report(plan_dirs[0])
    assert (
        metrics["lines"]["number"],
        metrics["rows"]["past_hour"],
        metrics["bought"],
    ) == (1, 1, 360)
    assert metrics["default_slices"]["one_per_banner"]
    assert metrics["targets"]["pacing"]["shortfall"] == 1100 - 360

    write_input_slices(tmp_path, SLICES[:1], "header")
    assert job("plan-hours", "--soft-targets") == 0
    for plan_dir in plan_dirs:
        assert [
            [row["buy_at_most"] for row in bundle["slices"]]
            for bundle in read_bundles(plan_dir)
        ] == [[30]]
        assert not (plan_dir / "plan.tsv").exists()
        assert list(plan_dir.parent.iterdir()) == [plan_dir]


def test_window_bundles_contain_nested_predicates(job, tmp_path):
    write_input_slices(
        tmp_path, [BASE_SLICE, {**BASE_SLICE, "hour_window": "9-11"}], "w24"
    )
    assert job("plan-windows", "--name", "noon", "--hour", 10) == 0
    predicates = [
        {"==": ["body.features.zone_id", 2]},
        {"==": ["body.features.dma", 7]},
        {"==": ["body.features.country", "XA"]},
        {"!": [{"in": ["body.features.region", ["north", "south"]]}]},
    ]
    passthrough_fields = {
        name: BASE_SLICE[name]
        for name in ("zone_id", "banner_id", "weight", "start_time", "end_time")
    }
    expected = {
        **passthrough_fields,
        "slice_id": f"0_{NINE_AM_EPOCH}",
        "buy_at_most": 20,
        "predicates": {"AND": predicates},
    }
    assert read_bundles(tmp_path / "out/noon") == [
        {"buying_strategy_id": -1, "slices": [expected]}
    ]
    assert report(tmp_path / "out/noon")["malformed_windows"] == 1


@pytest.mark.parametrize(
    "arguments", [["plan-windows"], ["validate", "--plan", "unused"]]
)
def test_job_fails_on_layout_mismatch(job, tmp_path, capsys, arguments):
    write_input_slices(tmp_path, SLICES, "w25")
    assert job(*arguments) == 1
    assert "part-0 doesn't have the columns" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("layout", "options"), [("w19", []), ("w25", ["--regular-zones"])]
)
def test_validator_reports_wrong_column_counts_despite_one_valid_line(
    job, tmp_path, capsys, layout, options
):
    write_input_slices(tmp_path, SLICES[:1], layout)
    with open(tmp_path / "in/part-0", "a") as part:
        part.write(f"{to_tsv_line(BASE_SLICE, POSITIONAL_LAYOUTS['w24'])}\n" * 99)
    assert job("validate", "--plan", "unused", *options) == 1
    assert "99 lines don't have the columns" in capsys.readouterr().err


def test_validator_accepts_basic_plan_only_within_same_year(
    spark, job, tmp_path, capsys
):
    write_input_slices(tmp_path, [*SLICES, BASE_SLICE | {"forecast": "many"}], "w19")
    assert job("plan-basic") == 0
    plan_path = tmp_path / "out/plan/plan.tsv"
    assert job("validate", "--plan", plan_path) == 0
    assert set(read_results(tmp_path / "out/checks.tsv").values()) == {"Passed"}
    assert spark.read.parquet(f"{tmp_path}/out/checks_bad_lines").select(
        "line_no"
    ).collect() == [(13,)]

    write_input_slices(
        tmp_path, [*SLICES, {**BASE_SLICE, "zone_id": -1, "campaign_id": 9}], "w25"
    )
    assert (
        job("validate", "--plan", plan_path, "--regular-zones", "--date", "2026-03-12")
        == 1
    )
    assert "check_time failed" in capsys.readouterr().err
    check_results = read_results(tmp_path / "out/checks.tsv")
    assert [name for name, result in check_results.items() if result != "Passed"] == [
        "check_time"
    ]


def test_failed_validation_preserves_current_plan_after_interrupted_release(
    job, tmp_path
):
    write_input_slices(tmp_path, SLICES, "w24")
    assert job("plan-and-release") == 0
    released_bundles = read_bundles(tmp_path / "out/current")
    assert len(released_bundles) == 2

    # Fail on the fifth rename: the first three replace the report and the fourth moves the current plan aside.
    with stopping_at_rename(5), pytest.raises(SimulatedJobFailure):
        job("plan-and-release")
    assert not (tmp_path / "out/current").exists()

    write_input_slices(tmp_path, [{**BASE_SLICE, "units": 5}], "w24")
    assert job("plan-and-release") == 1
    assert (
        read_results(tmp_path / "out/checks.tsv")["check_campaign_unit_limit"]
        == "Failed"
    )
    assert read_bundles(tmp_path / "out/current") == released_bundles


def test_zone_hour_plan_does_not_require_kpi_columns(job, tmp_path):
    slices = [BASE_SLICE, {**BASE_SLICE, "country": "XB", "forecast": 90}]
    write_input_slices(tmp_path, slices, "header", columns=HOURLY_COLUMNS[:17])
    assert job("plan-zone-hours", "--min-share", 1) == 0
    assert (
        sum(
            int(row["buy_at_most"])
            for row in table(tmp_path / "out/plan/plan.csv", ",")
        )
        == 120
    )
    metrics = report(tmp_path / "out/plan")
    assert (metrics["slices"], metrics["campaigns"], metrics["variables"]) == (2, 1, 2)
    assert metrics["targets"]["zone_fill"] == {
        "targets": 1,
        "missed": 0,
        "shortfall": 0,
        "cost": 0,
    }


def test_fill_targets_allocate_limited_demand_to_highest_penalty_zone(job, tmp_path):
    zones = [
        {"zone_id": 1, "forecast": 5000},
        {"zone_id": 2, "forecast": 1000},
        {"zone_id": 3, "forecast": 100},
    ]
    write_input_slices(tmp_path, [BASE_SLICE | zone for zone in zones], "header")
    assert job("plan-zone-hours", "--soft-targets") == 0
    allocation_by_zone = {
        row["zone_id"]: int(row["buy_at_most"])
        for row in table(tmp_path / "out/plan/plan.csv", ",")
    }
    assert allocation_by_zone["1"] >= 930


def test_loads_constraint_families_from_config_file(job, tmp_path):
    write_input_slices(tmp_path, SLICES, "header")
    (tmp_path / "families.json").write_text(
        '[{"name": "zone", "key": ["zone_id"], "value": "weight"}]'
    )
    assert job("plan-configured", "--families", tmp_path / "families.json") == 0
    assert [row["buy_at_most"] for row in table(tmp_path / "out/plan/plan.tsv")] == [
        "1"
    ] * 12
    assert job("plan-configured", "--families", tmp_path / "in/part-0") == 1


def test_exported_part_files_concatenate_into_one_lp_model(job, tmp_path):
    write_input_slices(
        tmp_path, [BASE_SLICE | {"kpi_forecast": 0.5, "kpi_goal": 1.5}], "header"
    )
    assert job("export-model") == 0
    lp_text = "".join(
        part.read_text()
        for part in sorted(tmp_path.glob("out/2025_03_12_09/model.lp/part-*"))
    )
    variable_id = re.search(r"x(\d+)", lp_text)[1]
    expected = """
        Maximize value: + 1 x# - 333.0 short_kpi_1_# - 333.0 short_kpi_2_# - 333.0 short_kpi_3_# - 1000.0 short_pacing_#
        Subject To
        campaign_#: + 1.0 x# <= 1000
        campaign_hour_#: + 1.0 x# <= 1000
        cell_#: + 1.0 x# <= 30
        kpi_1_#: + 0.5 x# + 1 short_kpi_1_# >= 0
        kpi_2_#: - 0.5 x# + 1 short_kpi_2_# >= 0
        kpi_3_#: - 1.0 x# + 1 short_kpi_3_# >= 0
        pacing_#: + 1.0 x# + 1 short_pacing_# >= 1100
        zone_hour_#: + 1.0 x# <= 30
        Bounds 0 <= x# <= 1000 General x# End
    """
    assert (
        re.sub(r"\\.*", "", lp_text).split()
        == expected.replace("#", variable_id).split()
    )


def test_preprocessing_reports_row_counts_per_filter(spark, job, tmp_path):
    overrides = [
        {},
        {"skip_daily_goal": True},
        {"forecast": 0},
        {"zone_id": -1},
        {"is_programmatic": True},
    ]
    write_input_slices(
        tmp_path, [{**BASE_SLICE, **override} for override in overrides], "h23"
    )
    assert job("preprocess", "--default-share", 0.1) == 0
    expected_counts = {
        "read": 5,
        "goal": 4,
        "forecast": 3,
        "regular": 1,
        "default": 2,
        "programmatic": 1,
    }
    assert report(tmp_path / "out/preprocessed")["rows"] == expected_counts
    output_df = spark.read.parquet(f"{tmp_path}/out/preprocessed/slices").select(
        "line_no", "zone_id", "buy_at_most"
    )
    assert sorted(output_df.collect()) == [(1, 2, None), (4, -1, 100), (5, -2, -1)]


@pytest.mark.parametrize(
    "options",
    [
        ["--name", "a.b"],
        ["--name", "a/b"],
        ["--format", "csv"],
        ["--hour", "24"],
        ["--default-share", "2"],
    ],
)
def test_rejects_invalid_options_before_spark_starts(options):
    with pytest.raises(SystemExit):
        parse_arguments(["plan-hours", "--input", "in", "--output", "out", *options])


def test_reports_missing_input(job, capsys):
    assert job("plan-hours") == 1
    assert "cannot read" in capsys.readouterr().err


def test_empty_input_fails_without_writing_output(job, tmp_path, capsys):
    write_input_slices(tmp_path, [], "header")
    assert job("plan-hours") == 1
    assert "no readable slices" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("names", "table_name"),
    [
        (
            [
                "backfill",
                "upsert-slices",
                "merge-terms",
                "follow-campaigns",
                "follow-and-replan",
            ],
            "slice_runs",
        ),
        (["merge-plans", "publish"], "plan_archive"),
        (["follow-lines"], "slice_lines"),
        (["follow-active-zones", "follow-outages", "follow-bookings"], "zone_requests"),
    ],
)
def test_incremental_jobs_succeed_on_empty_input(
    spark, empty_dir, tmp_path, names, table_name
):
    for name in names:
        plan_args = (
            ["--plans", f"{empty_dir}/plan_archive.parquet"]
            if "--plans" in COMMANDS[name][1]
            else []
        )
        path_args = [
            "--input",
            f"{empty_dir}/{table_name}.parquet",
            "--output",
            f"{tmp_path}/{name}",
        ]
        assert main([name, *path_args, *plan_args], spark) == 0


def test_writes_query_result_as_parquet(spark, odd_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "--query",
                "plan_hour_coverage",
                "--input",
                odd_dir,
                "--output",
                str(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/plan_hour_coverage").count() == 24
