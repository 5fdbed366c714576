"""Column expressions for documents, and helpers that preserve pass-through columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The hash distinguishes different texts that share an id.
TEXT_KEY = ("doc_id", "text_hash")


def words(text: Column | str) -> Column:
    """Split text into words, returning an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` uses it.

    The optimiser may inline a column into a lambda, which would evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_key() -> list[Column]:
    """Return the `TEXT_KEY` columns for a document."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("text_hash"),
    ]


def wrap_row(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"), *extra_columns)


def unwrap_row(wrapped_df: DataFrame) -> DataFrame:
    """Undo `wrap_row`, adding the fields of ``computed`` and overwriting same-named columns."""
    row = F.col("row")
    for name in wrapped_df.schema["computed"].dataType.names:
        row = row.withField(name, F.col("computed")[name])
    return wrapped_df.select(row.alias("row")).select("row.*")
