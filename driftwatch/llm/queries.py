"""Jobs that run the corpus operators on a directory of tables with production parameters.

The directory contains ``documents`` (doc_id, text and more), ``labels`` (doc_id, quality) and
``embeddings`` (vec_id, embedding), each as ``NAME.parquet``. When an operator returns full texts or
token ids, a job may report digests instead, so results can be compared across runs or tools.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.byte_bpe import encode_documents, read_ranks
from driftwatch.llm.crf import ChainCrf
from driftwatch.llm.documents import words
from driftwatch.llm.language_model import train_language_model
from driftwatch.llm.licenses import license_catalog, scan_licenses
from driftwatch.llm.line_dedup import remove_repeated_lines
from driftwatch.llm.packing import pack_documents
from driftwatch.llm.quality_classifier import score_quality, train_quality_classifier
from driftwatch.llm.quality_rules import apply_quality_rules
from driftwatch.llm.simhash import near_duplicate_groups
from driftwatch.llm.substring_dedup import remove_repeated_passages
from driftwatch.llm.vector_search import exact_top_k

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1
MIN_QUALITY = 0.3


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its failed quality rules."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def passage_dedup_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return word counts and a digest of each remaining text."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.concat_ws(" ", words("text")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    chunks_df = pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, quantized to 1/256."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(256 * value))

    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    return exact_top_k(vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5)


def line_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's remaining text and line counts."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    ranks = read_ranks(_tokenizer_file(BYTE_RANKS, tokenizer_dir))
    encoded_df = encode_documents(
        read_table(spark, data_dir, "documents"), ranks, decode=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with a 1/7 holdout."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=7)
    model, training_scores_df = train_language_model(docs.filter(~is_held_out))
    scores_by_split = {
        False: training_scores_df,
        True: model.score(docs.filter(is_held_out)),
    }
    flagged_dfs = [
        df.select("doc_id", F.lit(flag).alias("held_out"), *df.columns[1:])
        for flag, df in scores_by_split.items()
    ]
    return flagged_dfs[0].union(flagged_dfs[1])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained with 1/5 of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_quality_model(docs, data_dir)).select(
        "doc_id",
        _in_fold(0, folds=5).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences matched by each document's full text or a standalone paragraph or line."""
    findings_df = scan_licenses(
        read_table(spark, data_dir, "documents"), license_catalog(spark)
    )
    return findings_df.select(
        "doc_id",
        "digest",
        "is_license_text",
        F.array_join("licenses", ",").alias("licenses"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_quality_model(docs: DataFrame, data_dir: str) -> ChainCrf:
    """Train the quality classifier on the labels in ``data_dir``, excluding the holdout fold."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return train_quality_classifier(docs, labels_df.filter(~_in_fold(0, folds=5)))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token ids."""
    return pack_documents(
        docs, _tokenizer_file(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Test fold membership by the id's CRC32, which any tool can reproduce. Null ids never match."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)
