"""Helpers for small tables that do not grow with data volume, such as feature lists, model weights and histories."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.errors import SizeLimitError
from staycast.io import files


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, failing rather than truncating if there are more than ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"Found more than {limit} {description}")
    return rows


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def write_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Write a few rows to a single Parquet file from the driver, avoiding the overhead of a Spark job."""
    buffer = pa.BufferOutputStream()
    pq.write_table(
        _to_arrow_table(rows, StructType.fromDDL(schema)), buffer, use_dictionary=False
    )
    files.write_bytes(spark, path, buffer.getvalue().to_pybytes())
