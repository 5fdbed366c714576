"""Pack tokenised documents into training sequences using harmonic bin packing.

A piece longer than 1/(k + 1) of a sequence and at most 1/k of it has size class k, and a sequence
holds exactly k pieces of that class (Lee and Lee, "A simple on-line bin-packing algorithm", 1985).
Each task keeps one open sequence per class and runs independently, so no shuffle is needed.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.cached_tokenizer import CachedTokenizer
from driftwatch.llm.piece_cache import BYTES_PER_CALL, TOKEN_DTYPE
from driftwatch.llm.tasks import Columns, map_partitions, slice_by_size

PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "size_class int, ids binary"
)
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A slice of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first ``length`` tokens and the remainder."""
        head = self._replace(ids=self.ids[:length].copy())
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = 2048,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and pack into sequences of ``capacity`` tokens.

    ``tokenizer_path`` is a JSON file from the tokenizers library, broadcast to the executors.
    Each document is split into full sequences and a remainder. If the remainder would need more
    padding in its size class than ``max_padding`` times the document length, a piece that exactly
    fits the next class is split off and the check repeats. Pass infinity to disable these extra
    splits. Sequences still open when a task ends are concatenated and re-split at ``capacity``, so
    only the last of them is short.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's
    ``doc_tokens``, ``sequence_id`` (unique but not consecutive), ``offset`` within the sequence,
    the sequence's ``size_class`` (0 for concatenated sequences) and the token ``ids`` as
    little-endian unsigned 32-bit integers.

    Every row is packed in full, including duplicates and rows with a null id. A null or empty text
    yields only ``eos_token_id``. Other columns are ignored, and empty input produces empty output.
    Pieces within a size class are packed in document id order, so task retries are deterministic.
    """
    if capacity < 1 or max_padding < 0:
        raise ValueError(
            "capacity must be positive, and max_padding must not be negative"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        CachedTokenizer(tokenizer_json)
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Iterator[Piece]:
        ids, offsets = tokenizer.value.encode(batch["text"])
        ids_with_eos = np.insert(ids, offsets[1:], eos_token_id)
        ids_per_doc = np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:-1])
        for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), ids_per_doc):
            yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["partition"][0].as_py()
        ):
            pieces = (
                piece
                for batch in partition_batches
                for row_slice in slice_by_size(batch["text"], BYTES_PER_CALL)
                for document in tokenize_batch(batch[row_slice])
                for piece in split_by_size_class(document, capacity, max_padding)
            )
            sequences = enumerate(fill_sequences(pieces, capacity), partition_id << 33)
            while sequence_batch := list(islice(sequences, _SEQUENCES_PER_BATCH)):
                yield _sequences_to_columns(sequence_batch)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return map_partitions(
        sorted_texts.withColumn("partition", F.spark_partition_id()),
        pack_partitions,
        PIECES_SCHEMA,
    )


def split_by_size_class(
    document: Piece, capacity: int, max_padding: float
) -> Iterator[Piece]:
    """Split a document into pieces that each nearly fill a slot of their size class."""
    remainder = document
    while len(remainder.ids):
        length = min(len(remainder.ids), capacity)
        size_class = capacity // length
        if capacity / size_class - length > max_padding * document.doc_tokens:
            length = capacity // (size_class + 1)
        piece, remainder = remainder.split(length)
        yield piece


def fill_sequences(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int, list[Piece]]]:
    """Yield ``(k, sequence)`` once a class-k sequence has k pieces; flush leftovers as class 0."""
    open_sequences: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // len(piece.ids)
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)

    mixed_sequence, remaining_capacity = [], capacity
    for size_class in sorted(open_sequences):
        for remainder in open_sequences[size_class]:
            while len(remainder.ids):
                piece, remainder = remainder.split(remaining_capacity)
                mixed_sequence.append(piece)
                remaining_capacity -= len(piece.ids)
                if not remaining_capacity:
                    yield 0, mixed_sequence
                    mixed_sequence, remaining_capacity = [], capacity
    if mixed_sequence:
        yield 0, mixed_sequence


def _sequences_to_columns(
    sequences: list[tuple[int, tuple[int, list[Piece]]]],
) -> Columns:
    columns = defaultdict(list)
    for sequence_id, (size_class, pieces) in sequences:
        offset = 0
        for piece in pieces:
            sequence_fields = {
                "sequence_id": sequence_id,
                "offset": offset,
                "size_class": size_class,
            }
            token_fields = {
                "length": len(piece.ids),
                "ids": piece.ids.astype(TOKEN_DTYPE).tobytes(),
            }
            for name, value in (
                piece._asdict() | sequence_fields | token_fields
            ).items():
                columns[name].append(value)
            offset += len(piece.ids)
    return columns
