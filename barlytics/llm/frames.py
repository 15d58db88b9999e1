"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlytics.paths import Location

DOCUMENT_KEY = ["doc_order", "text_hash"]

_MAX_DOC_ID = 2**63 - 1
_INPUT_PREFIX = "given_"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet((Location(spark, data_dir) / f"{name}.parquet").literal)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def document_key() -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns, which sort documents by ``doc_id``.

    Null ids sort last. A hash distinguishes and orders different texts that share an id.
    """
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_DOC_ID)).alias("doc_order"),
        F.xxhash64(text_or_empty(), doc_id.isNull()).alias("text_hash"),
    ]


def add_working_columns(df: DataFrame, *columns: Column) -> DataFrame:
    """Add working columns, prefixing the input columns with :func:`given` to avoid collisions."""
    extended_df = df.select("*", *columns)
    return extended_df.toDF(
        *map(given, df.columns), *extended_df.columns[len(df.columns) :]
    )


def given(name: str) -> str:
    return _INPUT_PREFIX + name


def restore_input_columns(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the input columns and append ``new_columns``, replacing any with the same name."""
    names = (
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    )
    names = [name for name in names if name.lower() not in new_columns]
    columns = (
        *(F.col(f"`{given(name).replace('`', '``')}`") for name in names),
        *new_columns.values(),
    )
    # Apply the final names after the select, or an array lambda could resolve a column reference
    # to an earlier alias.
    aliased_columns = (column.alias(f"_{i}") for i, column in enumerate(columns))
    return df.select(*aliased_columns).toDF(*names, *new_columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if array lambdas use it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def constant_array(values: Iterable[int]) -> Column:
    """Build a non-empty array of longs from one literal instead of one expression per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
