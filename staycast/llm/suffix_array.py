"""Build a suffix array and longest common prefix (LCP) lengths over numeric sequences using only DataFrame operations.

Suffixes do not cross sequence boundaries. No step needs to colocate more than one sequence, or more than
sqrt(n) of the n suffixes.
"""

from functools import reduce
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    floor,
    get,
    inline,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from staycast.io.scratch import materialize
from staycast.operators.ordering import add_row_index

_END = -1
_SUFFIX_KEYS = ["sequence", "offset"]
_HALF_RANK_COLUMNS = ["first_half", "second_half"]


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the (``sequence``, ``symbols``) rows. Symbols must be non-negative.

    Returns each suffix's zero-based sort position ``place``, its ``sequence`` and ``offset``, and ``lcp``, the
    length of its longest common prefix with the previous suffix in sort order.
    """
    sorted_suffixes, _ = add_row_index(
        _rank_by_prefix_doubling(sequences), ["ranks", "sequence"], "place"
    )
    return _with_common_prefixes(sorted_suffixes)


def _rank_by_prefix_doubling(sequences: DataFrame) -> DataFrame:
    """Compute each suffix's sort key ``ranks``, the ranks of its prefixes of length 1, 2, 4 and so on.

    A prefix is ranked by the ranks of its two halves. A sequence is finished once the prefix length covers it.
    """
    max_length = sequences.agg(F.max(size("symbols"))).first()[0] or 0
    initial_suffixes = transform(
        "symbols",
        lambda symbol, offset: struct(
            offset.alias("offset"),
            get("symbols", offset - 1).alias("preceding"),
            array(symbol).alias("ranks"),
        ),
    )
    suffixes = sequences.select(
        "sequence", size("symbols").alias("length"), inline(initial_suffixes)
    )
    columns = suffixes.columns
    rank = element_at("ranks", -1)
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        second_half = lead(rank, prefix_length, _END).over(
            Window.partitionBy("sequence").orderBy("offset")
        )
        paired = materialize(suffixes.withColumn("second_half", second_half), "halves")
        finished.append(paired.filter(col("length") <= prefix_length).select(columns))
        remaining = paired.filter(col("length") > prefix_length).withColumn(
            "first_half", rank
        )
        suffixes = rank_pairs(remaining).withColumn(
            "ranks", array_append("ranks", col("rank"))
        )
        suffixes = suffixes.select(columns)
        prefix_length = 2 * prefix_length
    return reduce(DataFrame.unionByName, finished, materialize(suffixes, "ranks"))


def rank_pairs(suffixes: DataFrame) -> DataFrame:
    """Add a ``rank`` that orders materialized rows by (``first_half``, ``second_half``). Equal pairs share a rank.

    Only distinct pairs are sorted. The join is salted by ``sequence``, and each rank is replicated only to the salts
    its pair occurs with. This spreads out skewed keys, such as a common footer, while a rare pair costs one row.
    """
    n_salts = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = suffixes.withColumn("salt", pmod(F.hash("sequence"), lit(n_salts)))
    pairs = salted.groupBy(_HALF_RANK_COLUMNS).agg(collect_set("salt").alias("salts"))
    ranked = pairs.orderBy(_HALF_RANK_COLUMNS).withColumn(
        "rank", monotonically_increasing_id()
    )
    ranked = ranked.select(*_HALF_RANK_COLUMNS, "rank", explode("salts").alias("salt"))
    return salted.join(ranked, [*_HALF_RANK_COLUMNS, "salt"]).drop("salt")


def _with_common_prefixes(sorted_suffixes: DataFrame) -> DataFrame:
    """Compute each suffix's LCP with the previous suffix, in O(n log n) work even for highly repetitive sequences.

    Equal ranks bound the LCP between two powers of two, so only the symbols in that range are compared. If the same
    symbol precedes both suffixes, the comparison is skipped and the match end is reused from the previous offset.
    """
    current = sorted_suffixes.withColumn("rest", col("length") - col("offset"))
    other = struct(*_SUFFIX_KEYS, "preceding", "ranks", "rest").alias("other")
    previous = current.select((col("place") + 1).alias("place"), other)
    n_equal_ranks = size(
        F.filter("ranks", lambda rank, level: rank == get("other.ranks", level))
    )
    exclusive_bound = F.pow(2, n_equal_ranks).cast("bigint")
    shorter_length = least("rest", "other.rest")
    is_reducible = coalesce(col("preceding") == col("other.preceding"), lit(False))
    pairs = current.join(previous, "place", "left").select(
        "place",
        *_SUFFIX_KEYS,
        col("other.sequence").alias("other_sequence"),
        col("other.offset").alias("other_offset"),
        least(shiftright(exclusive_bound, 1), shorter_length)
        .cast("int")
        .alias("at_least"),
        when(
            ~is_reducible, least(exclusive_bound - 1, shorter_length).cast("int")
        ).alias("at_most"),
    )
    pairs = materialize(pairs, "neighbours")

    def join_symbol(steps: DataFrame, side: str) -> DataFrame:
        join_keys = [f"{side}_sequence", f"{side}_at"]
        return steps.join(
            sorted_suffixes.select(*_SUFFIX_KEYS, col("ranks")[0]).toDF(
                *join_keys, side
            ),
            join_keys,
        )

    steps = pairs.filter(col("at_least") < col("at_most"))
    steps = steps.withColumn(
        "step", explode(sequence("at_least", col("at_most") - 1))
    ).withColumns(
        {
            "own_sequence": col("sequence"),
            "own_at": col("offset") + col("step"),
            "other_at": col("other_offset") + col("step"),
        }
    )
    compared = join_symbol(join_symbol(steps, "own"), "other")
    mismatches = (
        compared.filter(col("own") != col("other"))
        .groupBy(_SUFFIX_KEYS)
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = col("offset") + coalesce("mismatch", "at_most")
    filled_match_end = last(match_end, ignorenulls=True).over(
        Window.partitionBy("sequence").orderBy("offset")
    )
    lcp = (filled_match_end - col("offset")).alias("lcp")
    return pairs.join(mismatches, _SUFFIX_KEYS, "left").select(
        "place", *_SUFFIX_KEYS, lcp
    )


def with_intervals(prefixes: DataFrame, n_suffixes: int) -> DataFrame:
    """Add ``interval``, the start position of the run of suffixes that share a row's first ``depth`` symbols.

    ``prefixes`` holds materialized suffix array rows, each with a ``depth``. At each depth it must contain either all
    or none of an interval's suffixes. Interval starts are forward-filled within blocks of positions and then
    across blocks, so no single task has to process a very large interval.
    """
    interval_start = when(col("lcp") < col("depth"), col("place"))
    blocks = prefixes.withColumn("block", floor(col("place") / (isqrt(n_suffixes) + 1)))
    preceding_blocks = (
        Window.partitionBy("depth")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_starts = blocks.groupBy("depth", "block").agg(
        F.max(interval_start).alias("last_opening")
    )
    last_starts = last_starts.select(
        "depth", "block", F.max("last_opening").over(preceding_blocks).alias("carried")
    )
    start_in_block = F.max(interval_start).over(
        Window.partitionBy("depth", "block").orderBy("place")
    )
    interval = coalesce(start_in_block, "carried").alias("interval")
    return blocks.join(last_starts, ["depth", "block"]).select(
        *prefixes.columns, interval
    )
