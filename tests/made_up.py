"""Small test tables. All patients, readings and corrupted records are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from staycast.models.network import Network
from staycast.schema import SOURCE_COLUMNS, SOURCE_FILES, TABLE_SCHEMAS

# Daylight saving time starts in New York on this date, which must not affect timezone-naive timestamps.
START = datetime(2131, 3, 11)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
}
_EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "ERROR",
    "error",
    "120/80",
    "nan",
    "1e999",
    "1d",
    "٣٧",
    '5"',
]
_EDGE_CASE_VALUES += [" 98 %", "1,5", "\t7", "-.5e1"]
_ITEMS = [-4, 7, 30, 200, 5_000_000_000]


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` hours after ``START``."""
    return START + timedelta(hours=hours)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all tables to ``folder`` and return its path. Unspecified tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_reading(
    row_id: int, stay_id: int, hours: float, item_id: int, value: object, **overrides
) -> dict:
    """Build a reading row that uses ``stay_id`` as both the patient ID and the admission ID."""
    keys = {
        "row_id": row_id,
        "subject_id": stay_id,
        "hadm_id": stay_id,
        "charttime": at(hours),
        "itemid": item_id,
    }
    return keys | {"value": str(value)} | overrides


def make_admission(
    row_id: int, stay_id: int, end_hours: float | None, **overrides
) -> dict:
    """Build an admission row that uses ``stay_id`` as both the patient ID and the admission ID."""
    times = {
        "admittime": START,
        "dischtime": None if end_hours is None else at(end_hours),
    }
    return (
        {
            "row_id": row_id,
            "subject_id": stay_id,
            "hadm_id": stay_id,
            "hospital_expire_flag": 0,
        }
        | times
        | overrides
    )


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write tables with nulls, conflicts and duplicates, skewed so one stay has a third of the readings."""
    rng = random.Random(seed)
    stays = [(rng.choice([-3, 1, 2, 2**40]) + i // 3, 100 + i) for i in range(14)]
    tables = _generate_hospital_tables(rng, stays)
    return write_tables(
        folder,
        **tables,
        extract_lines=_generate_extract_lines(rng, tables),
        forecasts=_generate_forecasts(rng, stays),
        epoch_log=_generate_epoch_log(rng),
        released_models=[
            {"model_id": n, "y_mean": 10.0 * n, "y_std": 7.5 * (n - 1)}
            for n in range(1, 6)
        ],
        **_generate_checkpoint(seed),
    )


def _inject_nulls(rng: random.Random, row: dict, null_rate: float = 0.03) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _assign_random_ids(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    ids = rng.sample(range(-len(rows), 2 * len(rows)), len(rows))
    return [row | {id_column: row_id} for row, row_id in zip(rows, ids, strict=True)]


def _generate_hospital_tables(
    rng: random.Random, stays: list[tuple]
) -> dict[str, list[dict]]:
    def generate_reading(candidate_stays: list[tuple]) -> dict:
        is_hot_key = rng.random() < 1 / 3
        subject_id, hadm_id = stays[0] if is_hot_key else rng.choice(candidate_stays)
        item_id = rng.choices(_ITEMS, [1, 30, 20, 10, 3])[0]
        numeric_text = "30" if item_id == 200 else f"{rng.uniform(-5, 150):.1f}"
        row = {
            "subject_id": subject_id + (rng.random() < 0.02),
            "hadm_id": 999 if rng.random() < 0.02 else hadm_id,
            "charttime": at(rng.randrange(70 if is_hot_key else 18) * 0.5001),
            "itemid": item_id,
            "value": (
                rng.choice(_EDGE_CASE_VALUES)
                if rng.random() < 0.15 and item_id != 200
                else numeric_text
            ),
            "storetime": at(
                24 * rng.choice([1, 1, 150, 300] if hadm_id % 3 else [1, 150])
            ),
        }
        return _inject_nulls(rng, row)

    def generate_admission(subject_id: int, hadm_id: int) -> dict:
        return {
            "subject_id": subject_id,
            "hadm_id": hadm_id,
            "admittime": at(rng.choice([0, -200, -1492, 60])),
            "dischtime": at(rng.choice([8, 8, 30.25, 50])),
            "hospital_expire_flag": rng.randrange(2),
            "admission_type": rng.choice(["URGENT", "urgent", ""]),
        }

    def generate_patient(subject_id: int) -> dict:
        dob = datetime(rng.choice([1831, 2050, 2101, 2131, 2140]), 6, 1)
        gender = rng.choice(["F", " m ", "U", ""])
        return _inject_nulls(
            rng, {"subject_id": subject_id, "gender": gender, "dob": dob}, 0.1
        )

    admissions = [generate_admission(*stay) for stay in stays]
    admissions[1] |= {"dischtime": None, "hospital_expire_flag": None}
    admissions[2] |= {"dischtime": None}
    for i, (subject_id, hadm_id) in enumerate(stays[5:]):
        admissions.append(
            _inject_nulls(rng, generate_admission(subject_id + i % 2, hadm_id), 0.2)
        )
    admissions += [admissions[0] | {"hospital_expire_flag": flag} for flag in (0, 1)]
    admissions.append(generate_admission(77, 777) | {"dischtime": None})
    chart_rows = [generate_reading(stays[:-1]) for _ in range(1100)]
    chart_rows = [
        row | {"storetime": at(24 * 300)} if row["hadm_id"] == stays[4][1] else row
        for row in chart_rows
    ]
    tables = {
        "chartevents": chart_rows + [chart_rows[0]] * 40,
        "labevents": [generate_reading(stays) for _ in range(300)],
        "admissions": admissions,
        "patients": [
            generate_patient(subject_id) for subject_id, _ in stays[3:] + stays[9:]
        ],
    }
    return {
        table: _assign_random_ids(rng, "row_id", rows) for table, rows in tables.items()
    }


def _generate_extract_lines(
    rng: random.Random, tables: dict[str, list[dict]]
) -> list[dict]:
    bad_values = [
        "12a",
        "1.5",
        "99999999999999999999",
        "3000000000",
        "2131-02-30",
        "2131-03-11 24:00:00",
        " 7",
        "?",
    ]

    def format_field(value: object) -> str:
        if value is None:
            text = rng.choice(["", "NA", "N/A", "NULL", "NaN"])
        elif isinstance(value, datetime):
            text = value.isoformat(rng.choice(" T"), "seconds").removesuffix(
                " 00:00:00"
            )
        else:
            text = (
                f"{value}.0"
                if isinstance(value, int) and rng.random() < 0.2
                else str(value)
            )
        text = rng.choice(bad_values) if rng.random() < 0.01 else text
        needs_quotes = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    files = {
        ("b", "NOTES.txt"): ["files sent"],
        ("b", "OLD_PATIENTS.csv"): ["subject_id,gender,dob", "1,F,"],
    }
    for folder_index, folder in enumerate(["b", "a 1+1=2%", "B/_c"]):
        for table, rows in tables.items():
            columns = rng.sample(
                ["row_id", *SOURCE_COLUMNS[table]], len(SOURCE_COLUMNS[table]) + 1
            )
            lines = [
                " \t",
                ",".join(
                    rng.choice([name, name.upper(), f'"{name}"']) for name in columns
                ),
            ]
            for row in rows[folder_index::3]:
                fields = [format_field(row[name]) for name in columns]
                row_variants = [fields, fields[:2], [*fields, ""], [], columns]
                lines.append(",".join(rng.choices(row_variants, [95, 2, 1, 1, 1])[0]))
            files[folder, SOURCE_FILES[table]] = lines
    files["z", "PATIENTS.csv"] = ["Subject_Id,gender ,dob", "1,F,"]
    files["z", "ADMISSIONS.csv"] = [""]
    files["z", "LABEVENTS.csv"] = ["subject_id,hadm_id,charttime,itemid,value"]
    files["", "CHARTEVENTS.csv"] = [
        "VALUE,subject_id,hadm_id,charttime,itemid,value,value",
        "1,5,6,2131-03-11,7,2,3",
    ]
    lines = [
        (folder, name, text)
        for (folder, name), texts in files.items()
        for text in texts
    ]
    rows = [
        dict(zip(TABLE_SCHEMAS["extract_lines"], (3 * n - 50, *line), strict=True))
        for n, line in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _generate_forecasts(rng: random.Random, stays: list[tuple]) -> list[dict]:
    def generate_forecast() -> dict:
        edge_case_prediction = rng.choice(
            [float("nan"), float("inf"), -float("inf"), 400.0]
        )
        row = {
            "model_id": rng.choice([1, 2, 2, 2, 3, 99]),
            "hadm_id": rng.choice(
                [stays[0][1], 999, *(hadm_id for _, hadm_id in stays)]
            ),
            "charttime": at(rng.randrange(12)),
            "pred_norm": (
                edge_case_prediction if rng.random() < 0.05 else rng.gauss(0, 2)
            ),
            "scored_at": at(rng.randrange(100)),
        }
        return _inject_nulls(rng, row)

    single_forecast = {
        "model_id": 4,
        "hadm_id": stays[0][1],
        "charttime": START,
        "pred_norm": 1.0,
    }
    rows = _assign_random_ids(
        rng,
        "forecast_id",
        [single_forecast, *(generate_forecast() for _ in range(600))],
    )
    return rows + rng.choices(rows, k=80)


def _generate_epoch_log(rng: random.Random) -> list[dict]:
    def generate_entry(run_id: int, epoch: int) -> dict:
        metrics = {
            name: rng.choice(
                [float("nan"), -float("inf"), *(n / 8 for n in range(1, 20))]
            )
            for name in ("loss", "mae", "val_loss", "val_mae")
        }
        metrics |= {0: {"val_loss": None}, 1: {"val_loss": float("nan")}}.get(
            run_id, {}
        )
        row = _inject_nulls(
            rng,
            metrics
            | {"lstm_units": 32 << run_id % 2, "logged_at": at(rng.randrange(99))},
            0.05,
        )
        return row | {"run_id": run_id, "epoch": epoch}

    entries = [
        generate_entry(run_id, rng.randrange(1, 41))
        for run_id in range(10)
        for _ in range(rng.choice([5, 40, 90]))
    ]
    rows = _assign_random_ids(rng, "log_id", entries)
    return rows + rng.choices(rows, k=30)


def _generate_checkpoint(seed: int) -> dict[str, list[dict]]:
    ranges = {
        7: (0.0, 100.0),
        8: (2.0, 3.0),
        30: (20.0, 60.0),
        200: (29.0, 29.0),
        5_000_000_000: (-5.0, 150.0),
    }
    shapes = Network.recurrent(10, len(ranges), units=4).shapes
    shapes |= {
        "linear/kernel": (10, len(ranges)),
        "linear/bias": (1,),
        "target/mean": (1,),
        "target/std": (1,),
    }
    rng = np.random.default_rng(seed)

    def generate_weights(name: str, shape: tuple) -> list[float]:
        low = 0.5 if name.endswith(("variance", "std")) else -1
        return rng.uniform(low, 1, shape).ravel().tolist()

    return {
        "checkpoint_features": [
            {"itemid": item, "range_min": a, "range_max": b}
            for item, (a, b) in ranges.items()
        ],
        "checkpoint_tensors": [
            {
                "tensor_name": name,
                "dims": list(shape),
                "weights": generate_weights(name, shape),
            }
            for name, shape in shapes.items()
        ],
    }
