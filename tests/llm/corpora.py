"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.sites import make_dataframe

Rows = list[tuple[int | None, str | None]]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n Two\u00a0joined  WORDS\x1c\u2003 é\u0301 İ ΟΔΟΣ 😀 中文 it's\x00 \r\n",
    "<|endoftext|> a<|startoftext|>b",
    "x" * 20_000,
]
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "computed",
    "text_hash",
    "content",
    "repeats",
    "counts",
    "_route",
    "a.b",
)


def generate_prose(seed: int, length: int, line: int = 12) -> str:
    """Generate sentences of synthetic words and stop words, with ``line`` words per line."""
    rng = Random(seed)
    syllables = "ba de fi go lu man ner os pra sti".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=3))

    line_lengths = [min(line, length - start) for start in range(0, length, line)]
    return "\n".join(
        " ".join(generate_word() for _ in range(n)).capitalize() + "."
        for n in line_lengths
    )


def make_edge_case_rows() -> Rows:
    """Return edge-case texts, a very long text, a duplicate row, a conflicting ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 60_000)]))
    rows += [(20, generate_prose(2, 40))] * 2
    return [
        *rows,
        (21, generate_prose(3, 40)),
        (21, "other"),
        (None, generate_prose(4, 40)),
    ]


def corpus(
    spark: SparkSession, rows: Rows | dict, num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame that includes `CONFLICTING_COLUMNS` and an all-null column."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    df = make_dataframe(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions, "text"
    )
    conflicting_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return df.withColumns(conflicting_columns).withColumn(
        "lang", F.expr("string(NULL)")
    )


def preserves_conflicting_columns(df: DataFrame) -> bool:
    """Return whether the conflicting columns added by `corpus` are unchanged in the first row."""
    return (
        tuple(df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).first())
        == CONFLICTING_COLUMNS
    )


def load_example_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
