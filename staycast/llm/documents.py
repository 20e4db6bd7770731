"""Shared input and output helpers for operators on document DataFrames."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform

from staycast.session import limit_arrow_batch_size


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace nulls in a text column with empty strings."""
    return coalesce(text, lit(""))


def texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, dropping all other columns to avoid name collisions."""
    return documents.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add the given temporary columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unnest_columns(
    df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Undo :func:`nest_columns` and add ``results``, replacing any input columns with the same names."""
    columns = {
        name.lower(): (name, col("row")[name])
        for name in df.schema["row"].dataType.names
    }
    columns |= {name: (name, column) for name, column in (results or {}).items()}
    # Rename last, or inside a lambda Spark would resolve a temporary column to the input column of the same name.
    return df.select(*(column for _, column in columns.values())).toDF(
        *(name for name, _ in columns.values())
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``func`` references it inside array lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless the session already configures a size.

    A worker needs about twenty times the batch size in memory, and Spark's default of 10,000 rows suits numeric
    data, not whole documents. The batch size does not affect results.
    """
    limit_arrow_batch_size(spark)
