"""A language model shard, stored as a trie of word ids with an integer weight per node.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets",
2017: nodes are stored level by level, with Elias-Fano encoded words and pointers.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs

from driftwatch.llm.arrays import lengths_to_offsets
from driftwatch.llm.elias_fano import EliasFano, PackedInts

_BUFFERS = ("words_low", "words_high", "pointers_low", "pointers_high", "weights")


@dataclass(frozen=True)
class Level:
    """The trie nodes at one depth, sorted by parent and word id.

    Attributes:
        pointers: The children of parent ``p`` are the nodes ``pointers[p]`` to ``pointers[p + 1]``.
        words: A leading zero, then each node's word id plus one, offset by the last value before
            its sibling range. This makes the level monotonic, with ids relative to their context.
        weights: Each node's weight, stored as an offset from ``least_weight``.
    """

    pointers: EliasFano
    words: EliasFano
    weights: PackedInts
    least_weight: int

    @classmethod
    def of(
        cls, parents: np.ndarray, word_ids: np.ndarray, weights: np.ndarray, above: int
    ) -> Level:
        """Build a level from sorted nodes. ``above`` is the node count of the parent level."""
        deltas = np.where(
            np.diff(parents, prepend=-1) > 0, word_ids + 1, np.diff(word_ids, prepend=0)
        )
        min_weight = int(weights.min(initial=0))
        bit_width = (int(weights.max(initial=0)) - min_weight).bit_length()
        return cls(
            EliasFano.of(lengths_to_offsets(np.bincount(parents, minlength=above))),
            EliasFano.of(lengths_to_offsets(deltas)),
            PackedInts.of(weights - min_weight, bit_width),
            min_weight,
        )

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node index for each (parent, word id) pair, or -1 if not found."""
        unique_parents, inverse = np.unique(parents, return_inverse=True)
        bases = self.words[self.pointers[unique_parents]]
        ends = self.pointers[unique_parents + 1]
        targets = bases[inverse] + word_ids + 1
        positions = np.minimum(self.words.successor(targets), ends[inverse])
        return np.where(self.words[positions] == targets, positions - 1, -1)


class NgramTrie:
    """An n-gram trie, stored as a sequence of levels from the root down."""

    def __init__(self, levels: Sequence[Level]):
        self.levels = levels

    def path_weights(self, paths: Sequence[np.ndarray]) -> np.ndarray:
        """Sum the weights along each path's longest matching prefix, given word ids per level."""
        sums = np.zeros(len(paths[0]), np.int64)
        active_paths = np.arange(len(sums))
        nodes = np.zeros_like(sums)
        for word_ids, level in zip(paths, self.levels):
            radix = word_ids.max(initial=0) + 1
            edge_keys, inverse = np.unique(
                nodes * radix + word_ids[active_paths], return_inverse=True
            )
            nodes = level.children(*np.divmod(edge_keys, radix))[inverse]
            active_paths = active_paths[nodes >= 0]
            nodes = nodes[nodes >= 0]
            sums[active_paths] += level.weights[nodes] + level.least_weight
        return sums

    def save(self, uri: str) -> None:
        """Write an Arrow file with one row per level, unless an earlier attempt committed it."""
        file_system, path = fs.FileSystem.from_uri(uri)
        if file_system.get_file_info(path).is_file:
            return
        rows = [
            dict(zip(_BUFFERS, _buffers(level)), least_weight=level.least_weight)
            for level in self.levels
        ]
        batch = pa.RecordBatch.from_pylist(rows)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        file_system.create_dir(path.rpartition("/")[0])
        with file_system.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write(batch)
        file_system.move(temp_path, path)

    @classmethod
    def open(cls, uri: str) -> NgramTrie:
        """Load a trie, memory-mapping locally mounted files and downloading remote ones."""
        file_system, path = fs.FileSystem.from_uri(uri)
        is_local = isinstance(file_system, fs.LocalFileSystem)
        with (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)

        def read_level(row: int) -> Level:
            buffers = [batch[name][row].values.to_numpy() for name in _BUFFERS]
            words = EliasFano(*buffers[0:2])
            pointers = EliasFano(*buffers[2:4])
            min_weight = batch["least_weight"][row].as_py()
            return Level(pointers, words, PackedInts(buffers[4]), min_weight)

        return cls([read_level(row) for row in range(batch.num_rows)])


def _buffers(level: Level) -> tuple[np.ndarray, ...]:
    words, pointers = level.words, level.pointers
    return (
        words.low.data,
        words.high,
        pointers.low.data,
        pointers.high,
        level.weights.data,
    )
