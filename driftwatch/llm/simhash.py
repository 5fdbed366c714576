"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. They are then
bucketed into cells, and each cell is searched with a `GrayIndex`. Two fingerprints that differ in
at most d bits match on at least one of any d + 1 disjoint bit sets, so using one cell per bit set
and value misses no pair. A cell that is too large for one task is split on its remaining bits.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftwatch.llm.arrays import lengths_to_offsets, concat_ranges
from driftwatch.llm.documents import TEXT_KEY, text_key, wrap_row
from driftwatch.llm.gray_index import GrayIndex, gray_rank
from driftwatch.llm.spans import Spans
from driftwatch.llm.staging import stage
from driftwatch.llm.tasks import Columns, map_partitions, map_slices
from driftwatch.operators.components import connected_components
from driftwatch.operators.groups import max_group_rows
from driftwatch.operators.joins import lookup_join

SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (see `compute_fingerprints`) and ``component_id`` per row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest document id. The fingerprint is a signed long.

    Null texts and texts without words have fingerprint zero and are matched like any other. Long
    texts are not truncated, and duplicate rows are preserved. Rows with a null id can connect other
    rows but never supply the component id, so it is null for a component with only such rows. Other
    columns are ignored, and empty input returns no rows.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each of the `near_duplicate_groups`, with all columns.

    Duplicate rows are reduced to one. Rows with a null id cannot represent a group and are dropped.
    """
    grouped_df = _with_representatives(docs, shingle_words, max_distance)
    representatives_df = stage(grouped_df.select("leader.*").dropna().distinct())
    deduped_df = wrap_row(docs, *text_key()).dropDuplicates(list(TEXT_KEY))
    return deduped_df.join(representatives_df, list(TEXT_KEY), "left_semi").select(
        "row.*"
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and a shingle is ``shingle_words`` words joined by spaces. Every
    occurrence of a shingle counts, and a text with fewer words forms a single shingle.
    """
    words = Spans.words(pc.ascii_lower(texts))
    keep_mask = (words.data != 0x20) & ((words.data < 0x09) | (words.data > 0x0D))
    keep_mask[words.ends] = True
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    normalized = words.data[keep_mask]
    normalized[offsets[1:] - 1] = 0x20

    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words, n_words - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + widths.repeat(n_shingles)] - 1
    hashes = np.empty(len(starts), "<u8")
    for shift in range(min(shingle_words, len(starts))):
        disjoint = slice(shift, None, shingle_words)
        hashes[disjoint] = _hash_disjoint(normalized, starts[disjoint], ends[disjoint])

    bin_offsets = (np.arange(len(texts)) * 256).repeat(n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()


def fingerprint_components(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Given distinct ``fingerprint`` values, return the ``component`` of each with a neighbour."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_cell(batches):
            fingerprints = batch["fingerprint"].to_numpy()
            index = GrayIndex(fingerprints.view(np.uint64), batch["cell"].to_numpy())
            roots = fingerprints[index.components(max_distance)]
            yield {
                "a": roots[roots != fingerprints],
                "b": fingerprints[roots != fingerprints],
            }

    sorted_df = (
        _assign_cells(distinct_df, max_distance)
        .repartition("cell")
        .withColumn("rank", gray_rank(F.col("fingerprint")))
        .sortWithinPartitions("cell", "rank")
    )
    edges_df = map_partitions(
        sorted_df.select("cell", "fingerprint"), find_edges, "a long, b long"
    )
    return connected_components(edges_df).withColumnRenamed("node", "fingerprint")


def _hash_disjoint(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the XXH64 hashes of sorted, non-overlapping byte ranges.

    The ranges and the gaps between them form an Arrow array, which avoids slicing in Python.
    """
    bounds = np.column_stack([starts, ends]).astype(np.int64, copy=False).ravel()
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    without_gaps = segments.to_numpy(zero_copy_only=False)[::2]
    return np.fromiter(
        map(xxh64_intdigest, without_gaps, repeat(SEED)), np.uint64, len(starts)
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and fingerprint, with its component's smallest key as ``leader``."""
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def hash_texts(
        texts: pa.Array, doc_ids: pa.Array, text_hashes: pa.Array
    ) -> Iterator[Columns]:
        fingerprints = compute_fingerprints(texts, shingle_words).view(np.int64)
        yield {"doc_id": doc_ids, "text_hash": text_hashes, "fingerprint": fingerprints}

    schema = "doc_id long, text_hash int, fingerprint long"
    fingerprints_df = stage(
        map_slices(docs.select("text", *text_key()), hash_texts, schema)
    )
    key = F.when(F.isnotnull("doc_id"), F.struct(*TEXT_KEY))
    distinct_df = stage(
        fingerprints_df.groupBy("fingerprint").agg(F.min(key).alias("first"))
    )

    components_df = fingerprint_components(
        distinct_df.select("fingerprint"), max_distance
    )
    assigned_df = stage(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
    )
    representatives_df = assigned_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    lookup_df = lookup_join(assigned_df, representatives_df, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints_df, lookup_df, ["fingerprint"])


def _assign_cells(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per ``cell`` and ``fingerprint``, with at most `max_group_rows` per cell.

    All fingerprints in a cell match on the bits selected by its mask.
    """
    max_rows = max(max_group_rows(distinct_df.sparkSession), 2 << max_distance)
    pending_df, masks, assigned_dfs = (
        distinct_df.withColumn("mask", F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        child_masks = F.create_map(
            *(
                literal
                for mask in masks
                for literal in (
                    F.lit(mask).cast("long"),
                    F.lit(_extend_mask(mask, max_distance + 1)),
                )
            )
        )
        cells_df = pending_df.select(
            "fingerprint", F.explode(child_masks[F.col("mask")]).alias("mask")
        )
        if assigned_dfs:
            cells_df = cells_df.distinct()
        cells_df = cells_df.withColumn(
            "cell", F.xxhash64("mask", F.expr("fingerprint & mask"))
        )
        oversized_df = stage(
            cells_df.groupBy("cell", "mask").count().filter(F.col("count") > max_rows)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if masks:
            pending_df = stage(
                lookup_join(cells_df, oversized_df, ["cell"], "left_semi")
            )
            cells_df = lookup_join(cells_df, oversized_df, ["cell"], "left_anti")
        assigned_dfs.append(cells_df.select("cell", "fingerprint"))
    return reduce(DataFrame.union, assigned_dfs)


def _extend_mask(mask: int, n_bands: int) -> np.ndarray:
    """Split the unset bits into ``n_bands`` disjoint bands and return ``mask`` ORed with each."""
    bits = np.int64(1) << np.arange(64)
    unset_bits = bits[bits & mask == 0]
    return np.array(
        [mask | np.bitwise_or.reduce(unset_bits[i::n_bands]) for i in range(n_bands)]
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by cell so that no cell spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        if last_cell_start or buffered and buffered[-1]["cell"][-1].as_py() != cells[0]:
            yield pa.concat_batches([*buffered, batch[:last_cell_start]])
            buffered = []
        buffered.append(batch[last_cell_start:])
    if buffered:
        yield pa.concat_batches(buffered)
