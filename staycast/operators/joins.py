"""Skew-aware joins between a large fact table and a smaller lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from staycast.io.small_tables import create_local_dataframe
from staycast.session import task_slots

BROADCAST_LIMIT_SETTING = "spark.staycast.broadcastBytes"
SALT = "_salt"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_PIECES_PER_PARTITION = 16
_MAX_PIECES = 200_000
_FEWEST_GROUPED_ROWS = 25_000
_MOST_GROUPED_ROWS = 400_000


def lookup(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``facts`` to a ``table`` of scalar columns without sending a hot key to one task.

    The table is broadcast if it is known to fit within ``spark.staycast.broadcastBytes``. Otherwise both
    sides are shuffled and hot keys are salted. ``how`` is inner, left, semi or anti.
    ``max_rows`` is an optional upper bound on the table's row count, which can avoid a scan to measure its size.
    """
    if _fits_broadcast(table, max_rows):
        return facts.join(broadcast(table), list(keys), how)
    return shuffled_lookup(facts, table, keys, how)


def shuffled_lookup(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`lookup` without trying a broadcast, for a table with about as many rows as ``facts``."""
    scalar_columns = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    return _salted_join(facts, table, list(keys), how, scalar_columns, facts).drop(SALT)


def lookup_for_aggregation(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    group_columns: Sequence[str],
    raw_facts: DataFrame,
    max_rows: int | None = None,
    grouped_twice: bool = False,
) -> DataFrame:
    """Perform an inner :func:`lookup` that shares a single shuffle with downstream aggregations.

    They must group by at least ``keys``, ``group_columns`` and the added :data:`SALT` column. Hot keys are salted by
    their ``group_columns`` values. Key frequencies come from ``raw_facts``, whose key columns are cheaper to read
    than ``facts`` is to compute. A single aggregation after a broadcast join does its own shuffle of partial results.

    With ``grouped_twice``, rows take many times their shuffle size in memory, so partitions are sized by row count.
    """
    n_partitions = _aggregation_partition_count(raw_facts) if grouped_twice else None
    if not _fits_broadcast(table, max_rows):
        return _salted_join(
            facts, table, list(keys), "inner", group_columns, raw_facts, n_partitions
        )
    joined = facts.join(broadcast(table), list(keys)).withColumn(SALT, lit(0))
    return (
        joined.repartition(n_partitions, *keys, *group_columns)
        if n_partitions
        else joined
    )


def _aggregation_partition_count(df: DataFrame) -> int:
    """Return a multiple of the task slot count that bounds rows per partition, or fewer partitions for a small table."""
    n_rows = max(df.count(), 1)
    slots = task_slots(df.sparkSession)
    return min(
        slots * math.ceil(n_rows / (slots * _MOST_GROUPED_ROWS)),
        math.ceil(n_rows / _FEWEST_GROUPED_ROWS),
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def _fits_broadcast(table: DataFrame, max_rows: int | None) -> bool:
    """Check the table against the broadcast limit, skipping the scan if fixed widths and ``max_rows`` prove it fits."""
    limit = broadcast_limit(table.sparkSession)
    fixed_width = 8 * (len(table.columns) + 1)
    string_sizes = [
        coalesce(octet_length(name), lit(0)) + 8
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    if max_rows is not None and not string_sizes and max_rows * fixed_width <= limit:
        return True
    return (
        table.agg(F.sum(sum(string_sizes, lit(fixed_width)))).first()[0] or 0
    ) <= limit


def _salted_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    how: str,
    salt_columns: Sequence[str],
    key_source: DataFrame,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join by distributing each hot key's fact rows over several salts and replicating its table rows for each salt.

    The salt is a hash of ``salt_columns``, so partitioning is deterministic across task retries.
    """
    key_hash = xxhash64(*keys)
    salt_counts = broadcast(
        _salt_counts(key_source.select(key_hash.alias("_key")), n_partitions)
    )
    n_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key", key_hash)
            .join(salt_counts, "_key", "left")
            .select(*df.columns, salt.alias(SALT))
        )

    salted_facts = add_salt(facts, pmod(F.hash(*salt_columns), n_salts))
    salted_table = add_salt(table, explode(sequence(lit(0), n_salts - 1)))
    if n_partitions:
        salted_facts, salted_table = (
            df.repartition(n_partitions, *keys, SALT)
            for df in (salted_facts, salted_table)
        )
    return salted_facts.join(salted_table, [*keys, SALT], how)


def _salt_counts(keys: DataFrame, n_partitions: int | None) -> DataFrame:
    """Compute the salts per hot key needed to limit each salt to 1/n of the rows. Fewer than n keys can need salting."""
    spark = keys.sparkSession
    n = min(
        _PIECES_PER_PARTITION
        * (n_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))),
        _MAX_PIECES,
    )
    counts = keys.groupBy("_key").count()
    n_salts = ceil(n * (col("count") / counts.agg(F.sum("count")).scalar()))
    hot_keys = counts.select("_key", n_salts.alias("_salts")).filter(col("_salts") > 1)
    return create_local_dataframe(spark, hot_keys.collect(), "_key bigint, _salts int")
