"""Table schemas, keys and defaults shared by all jobs."""

WINDOW_LENGTH = 10
TEST_SHARE = 0.2
SEED = 42
MAX_EPOCHS = 50
PATIENCE = 10
LONG_STAY_HOURS = 1500

EXPIRE_FLAG = "hospital_expire_flag"
STAY_KEY = ("subject_id", "hadm_id")
READING_KEY = (*STAY_KEY, "charttime", "itemid")
SERIES_KEY = (*STAY_KEY, "charttime", EXPIRE_FLAG)
SAMPLE_KEY = (*STAY_KEY, "step")

_READINGS_SCHEMA = {
    "row_id": "bigint",
    "subject_id": "bigint",
    "hadm_id": "bigint",
    "charttime": "timestamp_ntz",
    "itemid": "bigint",
    "value": "string",
    "storetime": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    "chartevents": _READINGS_SCHEMA,
    "labevents": _READINGS_SCHEMA,
    "admissions": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "hadm_id": "bigint",
        "admittime": "timestamp_ntz",
        "dischtime": "timestamp_ntz",
        EXPIRE_FLAG: "int",
        "admission_type": "string",
    },
    "patients": {
        "row_id": "bigint",
        "subject_id": "bigint",
        "gender": "string",
        "dob": "timestamp_ntz",
    },
    "extract_lines": {
        "line_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "line_text": "string",
    },
    "forecasts": {
        "forecast_id": "bigint",
        "model_id": "bigint",
        "hadm_id": "bigint",
        "charttime": "timestamp_ntz",
        "pred_norm": "double",
        "scored_at": "timestamp_ntz",
    },
    "epoch_log": {
        "log_id": "bigint",
        "run_id": "bigint",
        "lstm_units": "int",
        "epoch": "int",
        "loss": "double",
        "mae": "double",
        "val_loss": "double",
        "val_mae": "double",
        "logged_at": "timestamp_ntz",
    },
    "released_models": {"model_id": "bigint", "y_mean": "double", "y_std": "double"},
    "checkpoint_features": {
        "itemid": "bigint",
        "range_min": "double",
        "range_max": "double",
    },
    "checkpoint_tensors": {
        "tensor_name": "string",
        "dims": "array<int>",
        "weights": "array<float>",
    },
}

# Columns that default to null when missing from a table.
OPTIONAL_COLUMNS = frozenset({"storetime", "admission_type", "scored_at", "logged_at"})

# CSV file name and required header columns for each hospital source.
SOURCE_FILES = {
    "chartevents": "CHARTEVENTS.csv",
    "labevents": "LABEVENTS.csv",
    "admissions": "ADMISSIONS.csv",
    "patients": "PATIENTS.csv",
}
SOURCE_COLUMNS = {
    "chartevents": ("subject_id", "hadm_id", "charttime", "itemid", "value"),
    "labevents": ("subject_id", "hadm_id", "charttime", "itemid", "value"),
    "admissions": ("subject_id", "hadm_id", "admittime", "dischtime", EXPIRE_FLAG),
    "patients": ("subject_id", "gender", "dob"),
}


def to_ddl(columns: dict[str, str]) -> str:
    """Format a mapping of column names to types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
