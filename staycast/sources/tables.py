"""Read Parquet input tables and validate them against their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from staycast.errors import MissingColumnError
from staycast.io.small_tables import collect_at_most
from staycast.operators.scaling import LabelScale
from staycast.schema import OPTIONAL_COLUMNS, TABLE_SCHEMAS

MAX_RELEASED_MODELS = 1_000


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns, lowercase their names and cast them to their declared types.

    Each column resolves to its lowercase name, falling back to uppercase. Spark's own name resolution
    is case-insensitive, so columns are selected by position.
    """
    input_columns = df.columns
    select_exprs = []
    for name, dtype in TABLE_SCHEMAS[table].items():
        indices = [
            input_columns.index(variant)
            for variant in (name, name.upper())
            if variant in input_columns
        ]
        if not indices and name not in OPTIONAL_COLUMNS:
            raise MissingColumnError(f"Table {table} lacks the required column {name}")
        select_exprs.append(
            f"CAST({f'c{indices[0]}' if indices else 'NULL'} AS {dtype}) AS {name}"
        )
    return df.toDF(*(f"c{idx}" for idx in range(len(input_columns)))).selectExpr(
        *select_exprs
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a single file or a directory."""
    return conform_to_schema(spark.read.parquet(f"{data_dir}/{table}.parquet"), table)


def released_models(spark: SparkSession, data_dir: str) -> dict[int, LabelScale]:
    """Return the label statistics of each released model, keyed by ``model_id``."""
    rows = collect_at_most(
        read_table(spark, data_dir, "released_models"),
        MAX_RELEASED_MODELS,
        "released models",
    )
    return {row.model_id: LabelScale(row.y_mean, row.y_std) for row in rows}
