"""Represent the words or lines of a batch of texts as byte ranges in a single buffer."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from driftwatch.llm.arrays import from_binaries, hash_ranges

LINE_FEED = 10


@dataclass(frozen=True)
class Spans:
    """UTF-8 byte ranges, grouped by text.

    Attributes:
        data: The concatenated texts, each preceded by a line feed, with eight trailing line feeds.
        bounds: Positions of the line feed before each text and the one after the last text.
        starts, ends: Start and end byte positions of the spans, in order.
        offsets: Text ``i`` contains the spans from ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> Spans:
        """Split each text into word spans. Null texts produce no spans."""
        content, bounds = from_binaries(texts, np.uint8)
        data = np.insert(
            content, np.concatenate([bounds, bounds[-1:].repeat(7)]), LINE_FEED
        )
        bounds = bounds + np.arange(len(bounds))
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_bounds = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = word_bounds[0::2].copy()
        ends = word_bounds[1::2].copy()
        return cls(data, bounds, starts, ends, np.searchsorted(starts, bounds))

    @classmethod
    def lines(cls, texts: pa.Array) -> Spans:
        """Return a span for each non-blank line, excluding leading and trailing whitespace."""
        words = cls.words(texts)
        return words.grouped(words.line_offsets())

    def line_offsets(self) -> np.ndarray:
        """Return the offsets that group spans by line, skipping lines with no spans."""
        return np.unique(
            np.searchsorted(self.starts, np.flatnonzero(self.data == LINE_FEED))
        )

    def grouped(self, group_offsets: np.ndarray) -> Spans:
        """Merge each group of spans, delimited by ``group_offsets``, into a single span."""
        return replace(
            self,
            starts=self.starts[group_offsets[:-1]],
            ends=self.ends[group_offsets[1:] - 1],
            offsets=np.searchsorted(group_offsets, self.offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each span's full contents."""
        return hash_ranges(self.data, self.starts, self.ends)

    def text_without(self, row: int, intervals: Iterable[tuple[int, int]]) -> bytes:
        """Return the text at ``row`` with the sorted ``[first, stop)`` span intervals removed.

        Whitespace is kept from only one side of each interval, preferring a line break.
        """
        row_spans = slice(self.offsets[row], self.offsets[row + 1])
        starts = self.starts[row_spans]
        ends = self.ends[row_spans]
        data = memoryview(self.data)
        segments, cursor = [], self.bounds[row] + 1
        for first, stop in intervals:
            if first:
                segments.append(data[cursor : ends[first - 1]])
            if stop == len(starts):
                return b"".join(segments)
            separator = bytes(data[ends[stop - 1] : starts[stop]])
            if b"\n" in separator:
                segments.append(separator if first else separator.rpartition(b"\n")[2])
            elif first:
                segments.append(data[ends[first - 1] : starts[first]])
            cursor = starts[stop]
        return b"".join([*segments, data[cursor : self.bounds[row + 1]]])
