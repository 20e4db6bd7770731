"""Small synthetic corpora and related test helpers."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from staycast.io.small_tables import create_local_dataframe

LONG_TEXT = "\n".join(
    f"line {number} of a very long text, with wörds" for number in range(8000)
)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, "A text that comes twice.\nIt's in two rows  with one id."),
    (5, "A text that comes twice.\nIt's in two rows  with one id."),
    (6, "A text that comes twice.\nIt's in two rows  with one id."),
    (-7, "Ünïcode 漢字 🙂 and   odd spaces \x1c\x85 <|endoftext|>\r\n"),
    (2**40, LONG_TEXT),
    (None, "A row without an id."),
]
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row",
    "group",
    "size",
    "score",
    "spans",
    "shard",
    "version",
    "removed",
    "fingerprint",
    "draw",
    "a.b",
)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) rows, with a null ``source`` and each conflicting column set to "kept"."""
    documents = create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).withColumn("source", lit(None).cast("string"))
    return documents.select(
        "*", *(lit("kept").alias(name) for name in CONFLICTING_COLUMNS)
    )


def load_texts(data_dir: str) -> dict[int, str]:
    """Load the document texts in ``data_dir``, keyed by document id."""
    return {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python on executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(operator in plan for operator in ("EvalPython", "InPandas", "InArrow"))
