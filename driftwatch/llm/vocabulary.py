"""Assign frequency-ranked ids to the words of a corpus, and encode texts as those ids.

The vocabulary grows with the corpus, so it stays in a DataFrame. Texts are dictionary-encoded per
block, and only each block's distinct words are counted and joined. A word is identified by its
64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.arrays import from_binaries, lengths_to_offsets, to_binaries
from driftwatch.llm.spans import Spans
from driftwatch.llm.tasks import (
    BATCH_BYTES,
    Columns,
    arrow_schema,
    map_slices,
    record_batch,
    slice_by_size,
)
from driftwatch.operators.groups import with_row_number

# End-of-text token.
END = 0

_CODE_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class Frequencies:
    """Word counts by id, run-length encoded with one run per distinct count.

    N tokens have fewer than sqrt(2N) distinct counts, so this is small for any corpus. The last run
    holds the unknown word, whose id equals the vocabulary size.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    tokens_before: np.ndarray
    end_id: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> Frequencies:
        """Build the frequencies from a vocabulary produced by `assign_word_ids`."""
        runs = (
            vocabulary.groupBy("count")
            .agg(
                F.count("*").alias("words"),
                F.max(F.when(F.col("word") == END, F.col("id"))),
            )
            .toDF("count", "words", "end_id")
            .toArrow()
            .sort_by([("count", "descending")])
        )
        counts = runs["count"].to_numpy()
        run_lengths = runs["words"].to_numpy()
        end_id = pc.max(runs["end_id"]).as_py() or 0
        return cls(
            lengths_to_offsets(run_lengths),
            np.append(counts, 0),
            lengths_to_offsets(run_lengths * counts),
            end_id,
        )

    @property
    def unknown_id(self) -> int:
        """The id used for out-of-vocabulary words."""
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        """The total token count."""
        return int(self.tokens_before[-1])

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to pack ids in an encoded text."""
        return np.dtype("<u4" if self.unknown_id < 1 << 32 else "<u8")

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the occurrence count of each word id."""
        return self.counts[self._steps(ids)]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one (Laplace) smoothed probabilities for the given word counts."""
        return (counts + 1) / (self.tokens + self.unknown_id + 1)

    def token_ranges(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and length of each word's occurrences if all tokens were sorted by id."""
        run_idx = self._steps(ids)
        counts = self.counts[run_idx]
        return (
            self.tokens_before[run_idx] + (ids - self.first_ids[run_idx]) * counts,
            counts,
        )

    def _steps(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Tokenize texts into ASCII-lowercased words plus `END`, and dictionary-encode them per block.

    Each ``block`` has one row per distinct token (``word``, ``code``, ``count``) and one per
    document (``doc_id``, ``codes``). Blocks depend on input partitioning and row order, so stage
    the result.
    """

    def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Spans.words(pc.ascii_lower(texts))
        tokens = np.insert(words.hashes().view(np.int64), words.offsets[1:], END)
        return tokens, np.diff(words.offsets) + 1

    def encode_block(
        texts: pa.Array, doc_ids: pa.Array, row_ids: pa.Array
    ) -> Iterator[Columns]:
        tokens, lengths = map(
            np.concatenate,
            zip(*(tokenize(texts[part]) for part in slice_by_size(texts))),
        )
        encoded = pc.dictionary_encode(tokens)
        codes = encoded.indices.to_numpy().astype(_CODE_DTYPE, copy=False)
        words = encoded.dictionary
        yield {
            "block": pa.repeat(row_ids[0], len(words)),
            "word": words,
            "code": np.arange(len(words)),
            "count": np.bincount(codes),
        }
        yield {
            "block": pa.repeat(row_ids[0], len(texts)),
            "doc_id": doc_ids,
            "codes": to_binaries(codes, lengths_to_offsets(lengths)),
        }

    input_df = docs.select(
        "text", F.col("doc_id").cast("long"), F.monotonically_increasing_id()
    )
    schema = "block long, word long, code int, count long, doc_id long, codes binary"
    return map_slices(input_df, encode_block, schema, BATCH_BYTES)


def count_words(blocks: DataFrame) -> DataFrame:
    """Sum the ``count`` of each ``word`` across blocks."""
    return (
        blocks.filter("word IS NOT NULL")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def assign_word_ids(counts: DataFrame) -> DataFrame:
    """Assign each word in a staged table a 0-based ``id``, in order of descending frequency."""
    order = [F.desc("count"), "word"]
    ranked = with_row_number(
        counts.withColumn("corpus", F.lit(0)), ["corpus"], order, "rank"
    )
    return ranked.selectExpr("word", "count", "rank - 1 AS id")


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, frequencies: Frequencies
) -> DataFrame:
    """Return each document's ``tokens`` (packed word ids), ``doc_id`` and unique row id ``place``.

    Row ids depend on input partitioning and row order, so stage the result.
    """
    unknown_id = frequencies.unknown_id
    id_type = frequencies.id_type
    schema = "tokens binary, doc_id long"
    result_schema = arrow_schema(schema)

    def map_codes_to_ids(docs: pa.Table, id_lookup: pa.Table) -> pa.Table:
        codes, offsets = from_binaries(docs["codes"].combine_chunks(), _CODE_DTYPE)
        ids = np.full(codes.max() + 1, unknown_id, id_type)
        ids[id_lookup["code"].to_numpy()] = id_lookup["id"].to_numpy()
        tokens = to_binaries(ids[codes], offsets)
        doc_ids = docs["doc_id"].combine_chunks()
        return pa.table(
            record_batch({"tokens": tokens, "doc_id": doc_ids}, result_schema)
        )

    words = blocks.selectExpr("block AS word_block", "word", "code")
    id_lookup = words.join(vocabulary, "word").select("word_block", "code", "id")
    docs = blocks.filter("codes IS NOT NULL").select("block", "doc_id", "codes")
    cogrouped = docs.groupBy("block").cogroup(id_lookup.groupBy("word_block"))
    return cogrouped.applyInArrow(map_codes_to_ids, schema).withColumn(
        "place", F.monotonically_increasing_id()
    )
