"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.line_dedup import remove_repeated_lines
from driftwatch.llm.quality_classifier import drop_low_quality
from driftwatch.llm.queries import (
    MIN_QUALITY,
    fit_quality_model,
    pack_for_training,
    read_table,
)
from driftwatch.llm.simhash import drop_near_duplicates
from driftwatch.llm.staging import WorkTables, stage
from driftwatch.llm.substring_dedup import remove_repeated_passages


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table in ``sf_dir`` and drop low-quality documents.

    Null texts and texts with no words are dropped. Every other row is scored on its full text,
    regardless of its id. Rows that score exactly at the threshold are kept.
    """
    return drop_low_quality(docs, fit_quality_model(docs, sf_dir), MIN_QUALITY)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the first occurrence of each line, and drop documents with no lines left.

    Null or empty texts and rows with a null id pass through. Duplicate rows get the same edits.
    """
    return _unwrap_with_updated_text(
        remove_repeated_lines(_wrap_non_text_columns(docs)), "n_lines"
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked if their SimHash fingerprints of 4-word shingles differ by at most 4 bits.
    Texts with no words form one cluster. Duplicate rows are reduced to one, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also occur in a document with a smaller id.

    Documents that lose all their words are dropped. Null or empty texts and rows with a null id
    pass through. Duplicate rows get the same edits.
    """
    return _unwrap_with_updated_text(
        remove_repeated_passages(_wrap_non_text_columns(docs)), "n_words"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return the packed sequence segments with token ids and checksums.

    A null or empty text produces only the end token.
    """
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("substring_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the ``documents`` table in ``sf_dir``. Empty input gives empty output.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back by
    the next stage. It is deleted once that stage has written its own output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_outputs = []
    *cleaning_stages, (_, final_transform) = STAGES
    with WorkTables(spark) as work_tables:
        for _, transform in cleaning_stages:
            docs = work_tables.stage(transform(spark, docs, sf_dir))
            work_tables.drop(*previous_outputs)
            previous_outputs = [docs]
        return stage(final_transform(spark, docs, sf_dir))


def _wrap_non_text_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the rest in ``row`` so that added columns cannot overwrite it."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unwrap_with_updated_text(deduped_df: DataFrame, count_column: str) -> DataFrame:
    """Unnest ``row`` with the new text, update ``n_chars`` if present, and drop emptied rows."""
    is_modified = F.col("n_removed") > 0
    row = F.col("row").withField("text", F.col("text"))
    row_schema = deduped_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    all_removed = is_modified & (F.col("n_removed") == F.col(count_column))
    return deduped_df.filter(~all_removed).select(row.alias("row")).select("row.*")
