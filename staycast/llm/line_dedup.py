"""Deduplicate runs of lines, keeping the first occurrence, using a suffix array and only DataFrame operations.

1. Assign an id to each line that occurs more than once. Unique lines cannot be part of a repeat, so they split the
   documents into candidate runs of ids.
2. Keep only the first of identical candidate runs, which eliminates most boilerplate and large groups of duplicates.
3. Sort the suffixes of the remaining candidates. All occurrences of a run then form one suffix array interval whose
   common prefixes are at least as long as the run; the earliest is kept and the others are duplicates.
4. Merge overlapping duplicates into maximal runs and remove them from the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    lead,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from staycast.io.scratch import materialize, materialize_and_cleanup
from staycast.llm.documents import nest_columns, evaluate_once, unnest_columns
from staycast.llm.suffix_array import suffix_array, with_intervals
from staycast.operators.joins import lookup

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEYS = ["doc_id", "version"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_runs(
    documents: DataFrame, min_chars: int = 1, report: bool = True
) -> DataFrame:
    """Remove every run of whole lines that also starts at an earlier position in the corpus.

    Lines are split on "\\n", and positions are ordered by ``doc_id`` and line number. By default, duplicates of any
    length are removed, but a single empty line is kept as a paragraph break. To preserve short lines such as "}" in
    source code, set ``min_chars`` to the minimum run length in characters, including internal newlines.

    ``text`` is overwritten. With ``report``, ``removed_lines`` counts the removed lines and ``removed_runs`` lists
    them as zero-based, end-exclusive (``start``, ``end``) line ranges.

    All rows and other columns are preserved; the two report columns replace any with the same names. Null text stays
    null, a fully duplicated document becomes empty, and rows with a null id are unchanged. Rows with the same id and
    text are treated as one document and get the same result. Empty input produces empty output.
    """
    text = col("row.text")
    nested = nest_columns(
        documents, doc_id=col("doc_id").cast("bigint"), version=xxhash64("text")
    )
    corpus = nested.filter(col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEYS, text.alias("text")
    )
    duplicates = materialize_and_cleanup(
        documents.sparkSession,
        lambda: _find_duplicate_lines(corpus, min_chars),
        "copied-lines",
    )
    removed = coalesce("removed", array().cast("array<int>"))
    results = {
        "text": when(col("removed").isNull(), text).otherwise(
            _remove_lines(text, removed)
        )
    }
    if report:
        results |= {
            "removed_lines": F.size(removed).cast("bigint"),
            "removed_runs": _to_ranges(removed),
        }
    return unnest_columns(nested.join(duplicates, _DOCUMENT_KEYS, "left"), results)


def _find_duplicate_lines(corpus: DataFrame, min_chars: int) -> DataFrame:
    """For each document with duplicate lines, return their sorted line numbers as ``removed``."""
    spark = corpus.sparkSession
    candidates = materialize_and_cleanup(
        spark, lambda: _find_candidate_runs(corpus, min_chars), "stretches"
    )
    run_keys = [*_DOCUMENT_KEYS, "start"]
    first = F.min(struct(*run_keys, "sizes")).alias("first")
    first_runs = candidates.groupBy("symbols").agg(first).select("symbols", "first.*")
    first_runs = materialize(
        first_runs.orderBy(run_keys).withColumn(
            "sequence", monotonically_increasing_id()
        ),
        "sequences",
    )

    full_matches = candidates.select(
        *run_keys, F.size("symbols").alias("n_lines")
    ).join(first_runs, run_keys, "anti")
    partial_matches = _later_occurrences(first_runs, min_chars).join(
        first_runs.select("sequence", *run_keys), "sequence"
    )
    partial_matches = partial_matches.select(
        *_DOCUMENT_KEYS,
        (col("start") + col("offset")).alias("start"),
        col("depth").alias("n_lines"),
    )
    line_no = explode(sequence("start", col("start") + col("n_lines") - 1)).alias(
        "line_no"
    )
    lines = full_matches.unionByName(partial_matches).select(*_DOCUMENT_KEYS, line_no)
    return lines.groupBy(_DOCUMENT_KEYS).agg(
        sort_array(collect_set("line_no")).alias("removed")
    )


def _find_candidate_runs(corpus: DataFrame, min_chars: int) -> DataFrame:
    """Return the maximal runs of non-unique lines, with ``start``, line ids as ``symbols``, and ``sizes``."""
    lines = corpus.select(
        *_DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("line_no", "line")
    ).select(
        *_DOCUMENT_KEYS,
        "line_no",
        (length("line") + 1).alias("size"),
        *(xxhash64(lit(name), "line").alias(name) for name in _DIGEST_COLUMNS),
    )
    lines = materialize(lines, "lines")
    repeated = (
        lines.groupBy(_DIGEST_COLUMNS)
        .count()
        .filter(col("count") > 1)
        .sortWithinPartitions(_DIGEST_COLUMNS)
    )
    line_ids = materialize(
        repeated.select(
            *_DIGEST_COLUMNS, monotonically_increasing_id().alias("line_id")
        ),
        "line-ids",
    )
    run_id = col("line_no") - dense_rank().over(
        Window.partitionBy(_DOCUMENT_KEYS).orderBy("line_no")
    )
    run_lines = sort_array(collect_set(struct("line_no", "line_id", "size"))).alias(
        "members"
    )
    lines_with_ids = lookup(lines, line_ids, _DIGEST_COLUMNS).withColumn(
        "stretch", run_id
    )
    runs = lines_with_ids.groupBy(*_DOCUMENT_KEYS, "stretch").agg(run_lines)
    return runs.select(
        *_DOCUMENT_KEYS,
        col("members")[0]["line_no"].alias("start"),
        col("members.line_id").alias("symbols"),
        col("members.size").alias("sizes"),
    ).filter(aggregate("sizes", lit(0), lambda total, size: total + size) > min_chars)


def _later_occurrences(sequences: DataFrame, min_chars: int) -> DataFrame:
    """Return all runs (``sequence``, ``offset``, ``depth`` lines) except the earliest in each suffix array interval."""
    suffixes = materialize_and_cleanup(
        sequences.sparkSession, lambda: suffix_array(sequences), "suffix-array"
    )
    runs = materialize(
        suffixes.join(_covering_runs(sequences, min_chars), ["sequence", "offset"]),
        "runs",
    )
    intervals = with_intervals(runs, suffixes.count()).groupBy("depth", "interval")
    earliest = intervals.agg(F.min(struct("sequence", "offset")).alias("first")).select(
        "first.*", "depth"
    )
    return runs.select(earliest.columns).join(earliest, earliest.columns, "anti")


def _covering_runs(sequences: DataFrame, min_chars: int) -> DataFrame:
    """Return the shortest run of at least ``min_chars`` that starts at each line, and the shortest that ends there.

    The runs inside a maximal repeat cover it exactly, so checking two runs per line is sufficient.
    """
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    lines = sequences.select("sequence", posexplode("sizes").alias("offset", "size"))
    lines = lines.withColumn(
        "position", F.sum("size").over(offset_window) - col("size")
    )
    range_window = (
        Window.partitionBy("sequence").orderBy("position").rangeBetween(0, min_chars)
    )
    lines = lines.withColumns(
        {
            "n": count("*").over(range_window),
            "counts": F.sum("size").over(range_window) > min_chars,
        }
    )
    min_depth = (col("n") + when(col("counts"), 0).otherwise(1)).cast("int")
    lines = lines.withColumn(
        "deepest", greatest(min_depth, lead(min_depth).over(offset_window))
    ).filter("counts")
    return lines.select(
        "sequence", "offset", explode(sequence(min_depth, "deepest")).alias("depth")
    )


def _remove_lines(text: Column, removed: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = array_except(sequence(lit(0), F.size(lines) - 1), removed)
        return array_join(transform(line_numbers, lambda line_no: lines[line_no]), "\n")

    return evaluate_once(split(text, "\n"), join_remaining_lines)


def _to_ranges(line_numbers: Column) -> Column:
    starts = F.filter(
        line_numbers,
        lambda line_no, i: ~get(line_numbers, i - 1).eqNullSafe(line_no - 1),
    )
    ends = F.filter(
        line_numbers,
        lambda line_no, i: ~get(line_numbers, i + 1).eqNullSafe(line_no + 1),
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
