import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftwatch.llm import queries
from driftwatch.llm.packing import (
    Piece,
    split_by_size_class,
    fill_sequences,
    pack_documents,
)
from tests.llm.corpora import corpus, load_example_texts, make_edge_case_rows


def sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's token count, asserting that its pieces are contiguous and fit."""
    end_offsets = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length > 0
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity
    return list(end_offsets.values())


@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 130),
    st.sampled_from([0, 0.05, math.inf]),
)
@settings(database=None, deadline=None)
def test_size_class_k_sequence_contains_k_pieces_of_that_class(
    lengths, capacity, max_padding
):
    docs = [Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths)]
    pieces = [
        piece
        for doc in docs
        for piece in split_by_size_class(doc, capacity, max_padding)
    ]
    sequences = list(fill_sequences(pieces, capacity))
    for size_class, sequence in sequences:
        assert sum(len(piece.ids) for piece in sequence) <= capacity
        if size_class:
            assert [capacity // len(piece.ids) for piece in sequence] == [
                size_class
            ] * size_class
    packed = [
        (p.doc_id, token)
        for _, sequence in sequences
        for p in sequence
        for token in p.ids
    ]
    assert sorted(packed) == [(doc.doc_id, token) for doc in docs for token in doc.ids]
    assert all(
        piece.ids[0] == piece.start for _, sequence in sequences for piece in sequence
    )
    if max_padding == math.inf:
        assert len(pieces) == sum(math.ceil(length / capacity) for length in lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packing_preserves_all_token_ids_of_edge_case_rows(spark, tokenizer_dir, name):
    rows = make_edge_case_rows()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / name))
    pieces = pack_documents(
        corpus(spark, rows), str(tokenizer_dir / name), 1, 256
    ).coalesce(1)
    pieces = pieces.collect()
    sequence_lengths(pieces, 256)
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + position, token)
        for piece in pieces
        for position, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, len(token_ids), *pair) for pair in enumerate(token_ids)
        )
    assert actual == expected


def test_empty_input_returns_no_pieces(spark, tokenizer_dir):
    assert queries.pack_for_training(corpus(spark, []), str(tokenizer_dir)).isEmpty()


def test_job_packs_every_token_once_with_low_padding(spark, examples, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.PACKING_TOKENIZER))
    pieces = queries.packed_pieces(spark, examples).orderBy("start").collect()
    pieces_by_doc = defaultdict(list)
    for piece in pieces:
        pieces_by_doc[piece.doc_id].append(piece)
    for doc_id, text in load_example_texts(examples).items():
        remaining_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece in pieces_by_doc.pop(doc_id):
            assert piece.start == piece.doc_tokens - len(remaining_ids)
            assert piece.ids_crc32 == zlib.crc32(remaining_ids[: piece.length])
            remaining_ids = remaining_ids[piece.length :]
        assert not len(remaining_ids)
    assert not pieces_by_doc
    assert np.mean(sequence_lengths(pieces, 2048)) >= 0.97 * 2048
