"""Utilities for processing Arrow text batches in a task without per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks: text `i` is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each chunk's parent text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def totals(self, values: pa.Array) -> np.ndarray:
        """Sum chunk values per text, given one value per distinct chunk."""
        prefix_sums = np.zeros(len(self.codes) + 1, np.int64)
        np.cumsum(
            values.to_numpy(zero_copy_only=False)[self.codes], out=prefix_sums[1:]
        )
        return np.diff(prefix_sums[self.offsets])

    def joined(self, lists: pa.ListArray) -> pa.ListArray:
        """Concatenate chunk lists per text, given one list per distinct chunk."""
        chunk_lists = lists.take(self.codes)
        return pa.ListArray.from_arrays(
            chunk_lists.offsets.take(self.offsets), chunk_lists.values
        )

    def parts(self, chunks_per_part: int = 1 << 18) -> Iterator[tuple[slice, "Chunks"]]:
        """Yield row slices and their chunks, split at text boundaries to limit memory use."""
        for row_slice in slice_by_size(np.diff(self.offsets), chunks_per_part):
            offsets = self.offsets[row_slice.start : row_slice.stop + 1]
            codes = self.codes[offsets[0] : offsets[-1]]
            yield row_slice, Chunks(self.distinct, codes, offsets - offsets[0])


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into balanced slices, each totalling at most `limit` excluding its last row."""
    total = int(sizes.sum()) + 1
    slice_ids = (np.cumsum(sizes) - sizes) * -(-total // limit) // total
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(sizes)])
    ]


def slice_by_text_bytes(texts: pa.Array, limit: int) -> list[slice]:
    """Return row slices that each hold up to roughly `limit` bytes of text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to roughly `limit` bytes of `text`."""
    for batch in batches:
        for row_slice in slice_by_text_bytes(batch["text"], limit):
            yield batch[row_slice]


def chunk_texts(
    texts: pa.Array, find_starts: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> Chunks:
    """Split texts into chunks, preserving every byte.

    `find_starts` receives the concatenated bytes of all texts and each text's offset, and returns
    a boolean mask of the bytes that start a chunk. A text's first byte always starts a chunk.
    """
    texts = texts.cast(pa.string())
    _, offset_buffer, text_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(text_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_boundary = np.append(find_starts(data, offsets), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    return dictionary_encode_chunks(chunks, np.searchsorted(bounds, offsets))


def dictionary_encode_chunks(chunks: pa.Array, offsets: np.ndarray) -> Chunks:
    """Dictionary-encode chunks so that each distinct chunk is stored once."""
    encoded = chunks.dictionary_encode()
    return Chunks(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def group_by_parent_index(
    parents: np.ndarray, values: pa.Array, num_lists: int
) -> pa.ListArray:
    """Group values into one list per parent. Values must be sorted by zero-based parent index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parents, np.arange(num_lists + 1)), values
    )
