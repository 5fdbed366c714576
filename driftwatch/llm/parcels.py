"""Pack small integer records into one compressed row per shuffle key.

With one row per n-gram, a corpus takes several times the space of its text. Splitting the records
into byte planes and compressing them reduces that to about the size of the text.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from driftwatch.llm.arrays import lengths_to_offsets, run_offsets
from driftwatch.llm.tasks import Columns

PACKED_RECORDS_SCHEMA = "parcel binary, address long"


def pack_records(shuffle_keys: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Pack records, in order, as `PACKED_RECORDS_SCHEMA`. Keys and values must be non-negative."""
    key_dtype = np.min_scalar_type(shuffle_keys.max(initial=0))
    order = np.argsort(shuffle_keys.astype(key_dtype), kind="stable")
    offsets = run_offsets(shuffle_keys[order])
    widths = [(int(column.max(initial=1)).bit_length() + 7) // 8 for column in columns]
    byte_views = [
        column[order].view(np.uint8).reshape(-1, column.itemsize) for column in columns
    ]
    planes = np.stack(
        [view[:, i] for view, width in zip(byte_views, widths) for i in range(width)]
    )
    header = bytes([len(widths), *widths])
    compress = zstandard.ZstdCompressor(level=1).compress
    return {
        "parcel": [
            header + compress(planes[:, start:stop].copy())
            for start, stop in pairwise(offsets)
        ],
        "address": shuffle_keys[order[offsets[:-1]]],
    }


def unpack_records(packed_records: pa.Array) -> np.ndarray:
    """Decode one or more payloads into an int64 array of shape (n_columns, n_records)."""
    payloads = packed_records.to_pylist()
    n_columns = payloads[0][0]
    payload_widths = [payload[1 : 1 + n_columns] for payload in payloads]
    buffers = [zstandard.decompress(payload[1 + n_columns :]) for payload in payloads]
    offsets = lengths_to_offsets(
        [len(buffer) // sum(widths) for buffer, widths in zip(buffers, payload_widths)]
    )
    record_bytes = np.zeros((n_columns, offsets[-1], 8), np.uint8)
    for buffer, widths, (start, stop) in zip(
        buffers, payload_widths, pairwise(offsets)
    ):
        plane_indices = (
            (column, i) for column, width in enumerate(widths) for i in range(width)
        )
        for (column, i), plane in zip(
            plane_indices, np.frombuffer(buffer, (np.uint8, (stop - start,)))
        ):
            record_bytes[column, start:stop, i] = plane
    return record_bytes.view("<i8")[:, :, 0]
