"""A small test dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the deliberately corrupted text.
"""

import datetime as dt
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfwave.columns import FEATURES

TEXT = pa.string()
DOUBLE = pa.float64()
INT = pa.int32()
LONG = pa.int64()
DAY = pa.date32()
TIMESTAMP = pa.timestamp("us", "UTC")
_ID_FIELDS = {"store_id": TEXT, "item_id": TEXT}
_PARAMS_TYPE = pa.struct(
    dict(
        model_type=TEXT,
        features=TEXT,
        n_estimators=INT,
        max_depth=INT,
        random_state=INT,
    )
)
_METRICS_TYPE = pa.struct(dict(mae=DOUBLE, rmse=DOUBLE))
SCHEMAS = {
    "demand_raw": dict(
        date=TEXT, **_ID_FIELDS, demand=TEXT, ingested_at=TIMESTAMP, source_file=TEXT
    ),
    "demand_files": dict(file_path=TEXT, arrived_at=TIMESTAMP, content=TEXT),
    "demand_wide": _ID_FIELDS | {f"d_{day}": DOUBLE for day in range(1, 92)},
    "prediction_log": dict(
        date=DAY, **_ID_FIELDS, y_hat=DOUBLE, shock_score=DOUBLE, is_shock_pred=INT
    )
    | dict(model_name=TEXT, model_version=TEXT, scored_at=TIMESTAMP),
    "predict_requests": dict(request_id=LONG, received_at=TIMESTAMP, body=TEXT),
    "request_actuals": dict(request_id=LONG, observed_at=TIMESTAMP, actual=DOUBLE),
    "training_runs": dict(
        run_id=TEXT, start_time=TIMESTAMP, params=_PARAMS_TYPE, metrics=_METRICS_TYPE
    ),
    "model_registry": dict(
        model_name=TEXT, version=INT, run_id=TEXT, alias=TEXT, promoted_at=TIMESTAMP
    ),
    "forest_nodes": dict(run_id=TEXT, tree_no=LONG, node_no=LONG, feature=TEXT)
    | dict(threshold=DOUBLE, node_value=DOUBLE),
}

FIRST_DAY = dt.date(2015, 10, 20)
N_DAYS = 275
HOT_SERIES_KEY = ("WEB", "unknown")
_DEMAND_GENERATORS = {
    ("S1", "noisy"): lambda day, rng: round(
        rng.gauss(40, 4) * rng.choice([1] * 20 + [0, 4]), 4
    ),
    ("S1", "constant"): lambda day, rng: 0.1,
    ("S1", "steps"): lambda day, rng: 10 * (1 + day // 70 % 3) + rng.randint(0, 3),
    ("S1", "mostly zero"): lambda day, rng: rng.choice([0] * 6 + [3]),
    ("s1", "noisy"): lambda day, rng: rng.randint(5, 9) * (5 if day % 31 == 0 else 1),
    (" S1 ", ""): lambda day, rng: round(
        2 + day / 4 + 3 * math.sin(math.tau * day / 7) + 3, 4
    ),
    ("a||b", "c"): lambda day, rng: 5 if day < 200 else 500 + day,
    ("a", "b||c"): lambda day, rng: 5,
    ('q"u,o\r\nte', "Süd 倉庫"): lambda day, rng: rng.randint(0, 60),
}
_INVALID_DATES = [
    None,
    "",
    "2016-02-30",
    "2016-1-7",
    "20160107",
    " 2016-01-07",
    "2016-01-07\n",
    "date",
]
_INVALID_DATES += ["2016-01-07 00:00:00", "0000-01-01", "٢٠١٦-٠١-٠٧"]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    " ",
    "-1",
    "NaN",
    "inf",
    "Infinity",
    "1e999",
    "n/a",
    "12,50",
    "5d",
    "5f",
]
_EDGE_CASE_NUMBERS += [
    "0x10",
    "1_0",
    "5\n",
    "٥",
    "e5",
    ".",
    "-0.0",
    "+5",
    " 5 ",
    "5.",
    ".5",
    "5.0e+00",
]
_EDGE_CASE_NUMBERS += ["0.0004", "12500000"]


def write_data_folder(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table in ``SCHEMAS`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, fields in SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", fields, tables.get(name, []))
    return str(folder)


def write_rows(path: Path, fields: dict, rows: list[tuple]) -> None:
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(fields)), path)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    requests = _make_request_rows(rng)
    return {
        "demand_raw": _make_bronze_rows(rng),
        "demand_files": _make_file_rows(),
        "demand_wide": _make_wide_rows(rng),
        "prediction_log": _make_prediction_rows(rng),
        "predict_requests": requests,
        "request_actuals": _make_actuals_rows(rng, requests),
        **make_model_tables(),
    }


def day(offset: int) -> dt.date:
    return FIRST_DAY + dt.timedelta(days=offset)


def timestamp_at(days: float) -> dt.datetime:
    return dt.datetime.combine(FIRST_DAY, dt.time(), dt.UTC) + dt.timedelta(days=days)


def _make_bronze_rows(rng: random.Random) -> list[tuple]:
    def make_row(offset: int, series_key: tuple, demand) -> tuple:
        ingest_offset = (
            offset + rng.choice([1] * 12 + [-1, 2, 9, 80]) + rng.choice([0.01, 0.99])
        )
        return (
            str(day(offset)),
            *series_key,
            demand,
            timestamp_at(ingest_offset),
            f"feed_{int(ingest_offset) // 3}.csv",
        )

    rows = [
        make_row(offset, series_key, str(generate_demand(offset, rng)))
        for series_key, generate_demand in _DEMAND_GENERATORS.items()
        for offset in range(N_DAYS)
        for _ in range(rng.choice([0, 2] + [1] * 20))
    ]
    rows += [
        make_row(
            rng.randrange(200, 270), HOT_SERIES_KEY, f"{rng.expovariate(0.05):.2f}"
        )
        for _ in range(900)
    ]
    rows += [
        make_row(offset, ("sparse", "x"), str(offset % 11))
        for offset in range(0, N_DAYS, 23)
    ]
    rows += [make_row(offset, ("sparse", "gone"), "2") for offset in (-690, -689, -300)]
    rows += [
        make_row(5, ("single", item_id), "3") for item_id in ("\uffff", "\U0001f34e")
    ]
    rows += [
        make_row(offset, ("odd", "numbers"), raw_demand)
        for offset, raw_demand in enumerate(_EDGE_CASE_NUMBERS)
    ]
    rows += [
        (raw_date, "odd", "days", "1", timestamp_at(3), "bad.csv")
        for raw_date in _INVALID_DATES
    ]
    rows += [
        make_row(9, series_key, "1")
        for series_key in [(None, "x"), ("x", None), (None, None)]
    ]
    rows += rng.sample(rows, 150) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def _make_file_rows() -> list[tuple]:
    header = "date,store_id,item_id,demand"
    new_day_lines = "".join(f"{day(N_DAYS + n)},S1,noisy,{40 + n}\n" for n in range(4))
    contents = [
        "",
        "\n\r\n",
        f"{header},never filled",
        f"{header}\n{new_day_lines}",
        f"{header}\n{new_day_lines}",
        f"\r\nDemand,ITEM_ID,Store_Id,date\r\n\r\n7,steps,S1,{day(100)}\r\n5.00,b||c,a,{day(3)}",
        f"date,store_id,item_id,qty\n{day(280)},S1,steps,9\n",
        f'"date",store_id,item_id,note,demand\n"{day(281)}","S1","steps","a, ""b""","12"\n',
        f"{header},demand,,Promo Flag,a.b`c,source_file\n{day(282)},S1,steps,1,2,3,4,5,6,7\n",
        f'{header}\n{day(283)},S1\n,"",,\n \n{day(284)},S1,"open,4\n{day(285)},"S"1,st"eps,4\n',
        f"{header}\n{day(290)},sparse,x,1\n{day(290)},new,x,2e23\n{day(230)},WEB,unknown,7.777\n",
        f"\ufeff{header}\n{day(-5)},S1,constant,0.1\n{day(20)},S1,constant,-3\n{header}\n",
    ]
    return [
        (f"in/{n}.csv", timestamp_at(300 + n // 2), content)
        for n, content in enumerate(contents)
    ]


def _make_wide_rows(rng: random.Random) -> list[tuple]:
    demand_values = [None, -1.0, math.nan, math.inf, -0.0, 0.0] + [
        float(n) for n in range(12)
    ]
    series_keys = [
        ("S1", "noisy"),
        ("S1", "noisy"),
        ("sparse", "gone"),
        ("only", "sheet"),
        (None, "x"),
    ]
    rows = [
        (*series_key, *rng.choices(demand_values, k=91)) for series_key in series_keys
    ]
    return [*rows, rows[0]]


def _make_prediction_rows(rng: random.Random) -> list[tuple]:
    models = [("next_day_demand", v) for v in ("2", "9", "10", None)] + [
        (None, "9"),
        (None, None),
    ]
    invalid_values = [None, math.nan, math.inf]
    rows = [
        (
            day(rng.randrange(245, N_DAYS + 3)),
            *rng.choice([HOT_SERIES_KEY, ("no", "demand"), *_DEMAND_GENERATORS]),
            rng.choice(invalid_values + [rng.uniform(0, 50)] * 12),
            rng.choice(
                invalid_values + [rng.randrange(14) / 2] * 6 + [rng.uniform(0, 8)] * 6
            ),
            rng.choice([None, 2, 0, 0, 0, 1, 1]),
            *rng.choice(models),
            rng.choice([None, timestamp_at(280), timestamp_at(281)]),
        )
        for _ in range(1_200)
    ]
    return [
        *rows,
        *rows[:60],
        (day(1), "no", "demand", None, None, None, "lost", "1", None),
    ]


def make_request_body(**overrides) -> str:
    fields = dict(zip(FEATURES, [10.0, 9.5, 10.2, 1.5, 3, 12, 3]))
    return json.dumps(fields | overrides)


def _make_request_rows(rng: random.Random) -> list[tuple]:
    valid_body = make_request_body()
    bodies = [
        None,
        "",
        "null",
        "7",
        "{}",
        f"[{valid_body}]",
        valid_body[:-1],
        valid_body.replace('"', "'"),
    ]
    bodies += [
        f"{valid_body} x",
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"{valid_body}]",
        f" \n{valid_body}\t",
    ]
    bodies += [
        valid_body.replace("lag_1", "Lag_1"),
        valid_body[:-1] + ', "dow": 9}',
        '{"dow": 9, ' + valid_body[1:],
    ]
    for name in ("lag_7", "rolling_std_7", "dow", "weekofyear", "month"):
        values = [
            None,
            True,
            "3",
            " 3 ",
            3.0,
            3.5,
            -1,
            0,
            53,
            54,
            "NaN",
            "1e999",
            "",
            [3],
            1e30,
        ]
        bodies += [make_request_body(**{name: value}) for value in values]
    bodies += [make_request_body(trace={"dow": 99, "tags": ["a"]}, note="x" * 5_000)]
    bodies += [
        make_request_body(
            **{name: round(rng.uniform(0, 70), 3) for name in FEATURES[:4]}
        )
        for _ in range(60)
    ]
    rows = [
        (n, timestamp_at(286 + rng.randrange(240) / 48), body)
        for n, body in enumerate(bodies)
    ]
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def _make_actuals_rows(rng: random.Random, requests: list[tuple]) -> list[tuple]:
    delay_hours = [-1, 0, 5, 5, 30, 48, 48.001]
    values = [None, -1.0, math.nan, math.inf, 0.0, 4.0, 11.5, 90.0]
    rows = [
        (
            request_id,
            received_at + dt.timedelta(hours=rng.choice(delay_hours)),
            rng.choice(values),
        )
        for request_id, received_at, _ in rng.choices(requests, k=400)
    ]
    return [*rows, *rows[:20], (99_999, timestamp_at(287), 1.0)]


def make_model_tables() -> dict[str, list[tuple]]:
    """Build the model tables, with the Champion alias rolled back from version 10 to 9."""
    rng = random.Random(11)

    def build_tree(run_id: str, tree_no: int, node_no: int = 1) -> list[tuple]:
        value = rng.uniform(0, 50)
        if node_no >= 16 or rng.random() < 0.15:
            return [(run_id, tree_no, node_no, "leaf", 0.0, value)]
        node = (
            run_id,
            tree_no,
            node_no,
            rng.choice(FEATURES),
            rng.uniform(0, 20),
            value,
        )
        return [
            node,
            *build_tree(run_id, tree_no, 2 * node_no),
            *build_tree(run_id, tree_no, 2 * node_no + 1),
        ]

    params = dict(model_type="random_forest", features="", n_estimators=3, max_depth=4)
    mae_values = [2.0, 1.5, 1.5, None, math.nan, -math.inf, 3.0]
    runs = [
        (
            f"run{n}",
            timestamp_at(n // 2),
            params if n % 3 else None,
            {"mae": mae, "rmse": 4.0},
        )
        for n, mae in enumerate(mae_values)
    ]
    promotions = [
        (2, "run0", "Champion"),
        (9, "run1", "Champion"),
        (10, "run2", "Champion"),
    ]
    promotions += [(9, "run1", "Champion"), (11, "run1", "champion")]
    registry = [
        ("next_day_demand", *promotion, timestamp_at(n))
        for n, promotion in enumerate(promotions)
    ]
    registry += [
        ("trial", 10, "run3", None, timestamp_at(0)),
        ("trial", 9, "run0", None, timestamp_at(1)),
    ]
    return {
        "training_runs": [*runs, ("run7", timestamp_at(3), None, None)],
        "model_registry": registry,
        "forest_nodes": [
            node
            for n in range(4)
            for tree_no in range(3)
            for node in build_tree(f"run{n}", tree_no)
        ],
    }
