from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from driftwatch.llm import queries
from driftwatch.llm.byte_bpe import (
    SPLIT_PATTERN,
    decode_documents,
    encode_documents,
    read_ranks,
)
from driftwatch.llm.piece_cache import PieceCache
from driftwatch.llm.prefix_table import MergeRanks, PrefixTable
from tests.compare import rows_of
from tests.llm.corpora import (
    corpus,
    load_example_texts,
    make_edge_case_rows,
    preserves_conflicting_columns,
    generate_prose,
)
from tests.sites import make_dataframe

PIECES = st.binary(max_size=20) | st.text("aaehnt .é中-", max_size=60).map(str.encode)


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    return read_ranks(str(tokenizer_dir / queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def vocabulary(ranks) -> MergeRanks:
    return MergeRanks(ranks)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode by merging the lowest-ranked pair (leftmost on ties) until no pair forms a token."""
    parts = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return [ranks[part] for part in parts]


@given(PIECES, PIECES)
@settings(database=None, deadline=None)
def test_prefix_encodings_match_reference_after_append(vocabulary, head, tail):
    table = PrefixTable(vocabulary, head)
    data = head + tail
    table.append(tail)
    for length in {0, len(head), len(data) // 2, len(data)}:
        assert table.ids(length) == reference_bpe_encode(
            data[:length], vocabulary.ranks
        )


def test_encoding_matches_reference_for_all_tokens_and_random_sequences(
    vocabulary, ranks
):
    rng, tokens = Random(1), list(ranks)
    for data in [*tokens, *(b"".join(rng.choices(tokens, k=3)) for _ in range(5000))]:
        assert PrefixTable(vocabulary, data).ids() == reference_bpe_encode(data, ranks)


def test_replace_reencodes_only_near_edited_range(vocabulary):
    rng = Random(2)
    data = bytearray(generate_prose(1, 600).encode())
    table = PrefixTable(vocabulary, bytes(data))
    for start in [0, len(data) - 9, *(rng.randrange(3000) for _ in range(30))]:
        stop = start + rng.randrange(6)
        replacement = rng.choice([b"", b"e", b" the", "é".encode()])
        data[start:stop] = replacement
        assert table.replace(start, stop, replacement) <= 4 * vocabulary.longest
        assert table.ids() == PrefixTable(vocabulary, bytes(data)).ids()


def test_piece_cache_encodes_correctly_after_eviction():
    cache = PieceCache(
        lambda pieces: [list(piece.encode()) for piece in pieces], max_bytes=60
    )
    for texts in (
        [["a", "bc", ""], [], ["a"]],
        [["def", "ghij", "a"]],
        [["ghij", "bc"]],
    ):
        ids, offsets = cache.encode(pa.array(texts, pa.list_(pa.string())))
        assert [
            bytes(chunk.tolist()).decode() for chunk in np.split(ids, offsets[1:-1])
        ] == ["".join(text) for text in texts]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, ranks, library):
    characters = " ".join(
        f"a{chr(code)}{chr(code)} {chr(code)}1" for code in range(0x800)
    )
    spaces = "".join(
        f"x {c}  {c}" for c in map(chr, (0x1680, *range(0x2000, 0x2060), 0x3000))
    )
    rows = [*make_edge_case_rows(), (40, characters), (41, spaces + " " * 500)]
    decoded_df = decode_documents(encode_documents(corpus(spark, rows), ranks), ranks)
    actual = decoded_df.collect()
    assert len(actual) == len(rows) and preserves_conflicting_columns(decoded_df)
    for row in actual:
        ids = library.encode_ordinary(row.text or "")
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n_tokens) == (ids, len(ids))
        assert row.decoded == (row.text or "").encode()
    assert decode_documents(encode_documents(corpus(spark, []), ranks), ranks).isEmpty()


def test_malformed_ids_decode_to_null(spark, ranks):
    valid_ids = np.array([ranks[b"a"]], "<u4").tobytes()
    rows = list(
        enumerate([valid_ids, b"", None, valid_ids + b"\xff" * 4, valid_ids[:3]])
    )
    decoded_df = decode_documents(
        make_dataframe(spark, rows, "doc_id int, ids binary").coalesce(1), ranks
    )
    assert rows_of(decoded_df, "doc_id", "decoded") == list(
        enumerate([b"a", b"", None, None, None])
    )


def test_job_reports_digests_of_token_ids_and_decoded_text(spark, examples, library):
    texts = load_example_texts(examples)
    for row in queries.byte_pair_round_trip(spark, examples).collect():
        text = texts.pop(row.doc_id)
        assert (
            row.ids_sha256
            == sha256(np.array(library.encode_ordinary(text), "<u4")).hexdigest()
        )
        assert row.decoded_sha256 == sha256(text.encode()).hexdigest()
    assert not texts
