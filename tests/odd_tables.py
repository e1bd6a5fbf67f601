"""Small synthetic test tables with nulls, duplicates, conflicting records and malformed text."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slotwright.sources.schemas import HOURLY_COLUMNS, POSITIONAL_LAYOUTS, TABLE_SCHEMAS

MIDNIGHT = datetime(2025, 3, 12, tzinfo=timezone.utc)
DAY_START = int(MIDNIGHT.timestamp())
LARGE_ID = 2**59 + 1
NINE_AM_EPOCH = DAY_START + 9 * 3600
BASE_SLICE = {
    "hour": 9,
    "hour_window": "9,11",
    "zone_id": 2,
    "country": "XA",
    "region": "!north,south",
    "dma": "007",
    "start_time": NINE_AM_EPOCH,
    "end_time": NINE_AM_EPOCH + 3 * 3600 - 1,
    "forecast": 30,
    "kpi_forecast": 0.02,
    "banner_id": 10,
    "campaign_id": 1,
    "lifetime_impressions": 0,
    "today_impressions": 0,
    "needed_daily_quota": 1000,
    "skip_daily_goal": False,
    "weight": 1,
    "units": 5000,
    "kpi_type": "CTR",
    "kpi_goal": 0.01,
    "is_programmatic": False,
}

TARGETING_RULES = [
    None,
    "-1",
    "-1",
    "-1",
    "!-1",
    "",
    "!",
    "a",
    "b",
    "!a",
    "a,b",
    "b,a,a",
    "!a,b!",
    "a!b",
    "a,,c",
    " a",
    "007",
    "7, +8",
    "7,x",
    '"q"\\',
    "é\t\n",
    "1" * 19,
    "-0",
]
HOUR_WINDOWS = [
    "0,23",
    "9,9",
    "09,12",
    "9,12",
    "6,11",
    "8,9",
    "12,23",
    "0,8",
    "12,9",
    "9,24",
    "9",
    "9,12\n",
    " 9,12",
    "",
    "009,12",
    "٩,12",
]
EPOCH_TIMESTAMPS = [
    None,
    0,
    -1,
    DAY_START + 9 * 3600,
    DAY_START + 12 * 3600 - 1,
    DAY_START + 86400,
    DAY_START * 1000,
    1735689599,
    1735689600,
    1767225599,
    1767225600,
]
BAD_FIELDS = [
    "",
    "",
    "NaN",
    "1e999",
    "0,004",
    " 5",
    "+5",
    ".5",
    "5.",
    "1e3",
    "1" * 19,
    "-",
    "5d",
    "TRUE",
    '"7"',
    "٣",
]


def at(hours: float) -> datetime:
    return MIDNIGHT + timedelta(hours=hours)


def make_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    hourly_slices = [random_slice(rng) for _ in range(700)]
    tables = {
        "hourly_slices": hourly_slices,
        "window_slices": [random_window(rng) for _ in range(500)],
        "slice_runs": _make_run_rows(rng),
        "zone_requests": _make_request_rows(rng),
        "draft_allocations": _make_draft_rows(rng, hourly_slices),
        "window_plan_rows": [
            {
                **random_window(rng),
                "zone_id": rng.choice([-2, 1, 2, 9]),
                "campaign_id": rng.randint(3, 15),
                "buy_at_most": rng.choice([None, 0, -1, 1, 40, 900]),
            }
            for _ in range(200)
        ],
        "plan_archive": _make_archive_rows(rng),
    }
    with_duplicates = {
        name: rows + rng.choices(rows, k=len(rows) // 10)
        for name, rows in tables.items()
    }
    return {
        **with_duplicates,
        "slice_lines": _make_slice_lines(rng),
        "bundle_lines": _make_bundle_lines(rng),
    }


def write_table(path, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, schema=to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(output_dir, tables: dict[str, list[dict]]) -> str:
    for table_name in TABLE_SCHEMAS:
        write_table(
            f"{output_dir}/{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def to_tsv_line(row: dict, columns) -> str:
    return "\t".join(
        "" if row.get(name) is None else str(row[name]) for name in columns
    ).replace("\n", "")


def random_slice(rng: random.Random) -> dict:
    campaign_id = rng.choice([1, 1, 1, 1, *range(2, 12), LARGE_ID])
    banner_id = campaign_id % 100 * 10 + rng.randint(0, 2)

    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.93 else rng.choice([None, *edge_cases])

    return {
        "hour": sample_value(rng.choice([3, 7, 9, 9, 10, 23]), 0),
        "zone_id": rng.choice([-3, -2, -1, 0, 1, 1, 1, 2, 2, 3, 4, LARGE_ID]),
        "country": sample_value("XA", "xa", "XA ", "0", "-1", ""),
        "region": sample_value(
            rng.choice(["é", "e\u0301"]), "0", "\U0001f600", "\uff21", 'a"|\\'
        ),
        "domain": sample_value("site.example", "-1"),
        "forecast": sample_value(rng.choice([40, 40, 150]), 0, -1, 333),
        "kpi_forecast": sample_value(rng.choice([0.002, 0.03, 1.5, 7.0]), 0.0, -1.0),
        "banner_id": sample_value(banner_id, 10) or LARGE_ID,
        "campaign_id": campaign_id,
        "limitation": sample_value('x is "y"', "-1"),
        "lifetime_impressions": sample_value(banner_id * 3, 7),
        "today_impressions": sample_value(banner_id % 7, 2),
        "lifetime_metric_numerator": sample_value(banner_id % 5),
        "today_metric_numerator": sample_value(1),
        "needed_daily_quota": sample_value(
            [0, 1500, 50, 10, 400, 90][campaign_id % 6], 0, 60
        ),
        "skip_daily_goal": sample_value(campaign_id % 4 == 2, True),
        "weight": sample_value(1, 5),
        "priority": sample_value(5),
        "units": sample_value(500 + campaign_id % 9 * 100, 0),
        "experiment_percentage": sample_value(100),
        "kpi_type": sample_value(
            ["Interaction", "CTR", "-1", "CTR", "PACING"][campaign_id % 5],
            "ctr",
            "0",
            "CTR ",
        ),
        "kpi_goal": sample_value([0.01, 5.0, 2.0][campaign_id % 3], 0.0, -4.0),
        "is_programmatic": sample_value(campaign_id == 7, True),
    }


def random_window(rng: random.Random) -> dict:
    return {
        **random_slice(rng),
        **{
            name: rng.choice(TARGETING_RULES) if rng.random() < 0.5 else "-1"
            for name in ("dma", "country", "region")
        },
        "hour_window": rng.choice(HOUR_WINDOWS[:7] * 3 + HOUR_WINDOWS),
        "forecast": rng.choice([None, -1, 0, 1, 5, 7, 30]),
        "start_time": rng.choice(EPOCH_TIMESTAMPS),
        "end_time": rng.choice(EPOCH_TIMESTAMPS),
    }


def _make_run_rows(rng: random.Random) -> list[dict]:
    return [
        {
            **random_slice(rng),
            "run_ts": at(hour),
            "received_at": at(hour + rng.choice([0.1, 0.1, 9])),
        }
        for hour in (-2, -1, 0, 3, 6, 6.5, 7, 8, 9, 10)
        for _ in range(60)
    ]


def _make_request_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "zone_id": rng.choice([1, 2, 3, 77]),
            "requests": rng.choice([None, -1, 0, 0, 5, 90, 400]),
            "hour_start": at(rng.randint(-60, 9)),
            "received_at": at(rng.randint(-60, 30)),
        }
        for _ in range(350)
    ]


def _make_draft_rows(rng: random.Random, hourly_slices: list[dict]) -> list[dict]:
    null_defaults = {"hour": 0, "country": "0", "region": "0"}
    return [
        {
            **row,
            **{
                name: value
                for name, value in null_defaults.items()
                if row[name] is None
            },
            "buy_at_most": rng.choice([None, -1, 0, 1, 3, 8, 20, 2000]),
        }
        for row in rng.choices(hourly_slices, k=250)
    ]


def _make_archive_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "slice_id": f"{i}_{int(at(hour).timestamp())}",
            "published_at": at(hour),
            "hour": rng.choice([-2, -1, 0, 3, 6, 7, 9, 23, 24]),
            "zone_id": rng.choice([-2, 0, 1, 1, 2]),
            "banner_id": rng.choice([10, 11, 20, LARGE_ID]),
            "weight": 1,
            "country": rng.choice(["XA", "XA", ""]),
            "region": rng.choice(["é", "é", '"\\\n\U0001f600']),
            "buy_at_most": rng.choice([None, -1, 0, 7, 300]),
            "kpi_type": "CTR",
            "kpi_score": rng.choice([0.0, 1e-7, 0.1 + 0.2]),
            "is_programmatic": rng.random() < 0.2,
        }
        for hour, num_rows in (
            (-0.9, 25),
            (0, 30),
            (3.1, 1),
            (6.1, 41),
            (6.2, 9),
            (6.75, 20),
            (9.1, 10),
        )
        for i in range(num_rows)
    ]


def _to_numbered_lines(files: dict[str, list[str]], **extra_columns) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": line, **extra_columns}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_slice_lines(rng: random.Random) -> list[dict]:
    def make_lines(columns, count: int) -> list[str]:
        lines = []
        for _ in range(count):
            row = random_window(rng) if "dma" in columns else random_slice(rng)
            if rng.random() < 0.3:
                row[rng.choice(columns)] = rng.choice(BAD_FIELDS)
            line = to_tsv_line(row, columns)
            lines.append(
                rng.choice([line] * 12 + ["", line[:20], line + "\t", *lines[-1:]])
            )
        return lines

    rows = _to_numbered_lines({"unknown": ["1\t2"]}, layout="w99")
    for layout, columns in POSITIONAL_LAYOUTS.items():
        files = {
            layout: make_lines(columns, 200),
            f"{layout}-misfit": make_lines(columns[:5], 3),
            f"{layout}-empty": [""],
        }
        rows += _to_numbered_lines(files, layout=layout)
    shuffled_columns = rng.sample(HOURLY_COLUMNS, len(HOURLY_COLUMNS))
    header = (
        "\t".join(shuffled_columns)
        .replace("kpi_forecast", "KPI_SCORE")
        .replace("kpi_type", "KPI_TYPE")
    )
    partial_columns = [
        "campaign_id",
        "banner_id",
        "zone_id",
        "start_time",
        "weight",
        "weight",
    ]
    files = {
        "shuffled": [
            header,
            *make_lines(shuffled_columns, 80),
            header,
            *make_lines(shuffled_columns, 20),
        ],
        "few": ["\t".join(partial_columns).upper(), *make_lines(partial_columns, 20)],
        "no-ids": ["hour\tzone_id", "9\t1"],
        "header-only": [header],
    }
    return (
        rows
        + _to_numbered_lines(files, layout="header")
        + _to_numbered_lines({"headless": [header, "9\t1"]}, layout="header")[1:]
    )


def _make_bundle_lines(rng: random.Random) -> list[dict]:
    predicates = [
        {"==": ["body.features.zone_id", LARGE_ID]},
        {"==": ["body.features.dma", "7"]},
        {"in": ["body.features.dma", [7, -8, 7]]},
        {"!": [{"in": ["body.features.region", ["é", 7, "", '"']]}]},
        {"!": [{"==": ["body.features.country", -1]}]},
    ]

    def make_bundled_slice() -> dict:
        fields = {
            "slice_id": f"{rng.randint(0, 9)}_1",
            "zone_id": LARGE_ID,
            "banner_id": 3,
            "weight": None,
            "hour": -1,
            "buy_at_most": rng.choice([12.0, 12, -1.0, LARGE_ID]),
            "country": "X\u00c5",
            "region": '\\"\U0001f600',
            "KPI_TYPE": "CTR",
            "KPI_SCORE": rng.choice([1, 0.25]),
            "is_programmatic": False,
            "start_time": 1,
            "end_time": 2,
            "extra": {"slices": [1]},
            "predicates": {"AND": rng.choices(predicates, k=rng.randint(0, 3))},
        }
        return dict(rng.sample(list(fields.items()), len(fields) - 2))

    lines = [
        "",
        "null",
        "[]",
        "{}",
        '{"slices": null}',
        '{"slices": [{}]}',
        '[{"slices": [{}]}]',
        "{'slices': [{}]}",
    ]
    for _ in range(40):
        slices = [make_bundled_slice() for _ in range(rng.randint(0, 4))]
        line = json.dumps(
            {"slices": slices, "buying_strategy_id": rng.choice([-1, 12, None])}
        )
        lines.append(
            rng.choice(
                [line] * 6
                + [
                    f" {line} ",
                    line[:-1],
                    line[: len(line) // 2],
                    line + line,
                    line + "]",
                ]
            )
        )
    return _to_numbered_lines({"plan.json": lines})
