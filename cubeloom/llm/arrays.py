"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    ends = lengths.cumsum()
    shifts = (starts - ends + lengths).repeat(lengths)
    return shifts + np.arange(len(shifts))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array of segments."""
    return np.arange(len(lengths)).repeat(lengths)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of runs of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return runs_from_start_mask(is_start)


def runs_from_start_mask(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run starts and lengths from a start mask. The first element always starts a run."""
    boundaries = np.ones(len(is_start) + 1, bool)
    boundaries[1:-1] = is_start[1:]
    boundaries = boundaries.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    run_starts, lengths = runs_from_start_mask(starts > np.roll(max_ends, 1))
    return starts[run_starts], max_ends[run_starts + lengths - 1]


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the sliding-window minimum in about log2(window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offsets_buffer, data_buffer = texts.buffers()
    start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * texts.offset)[0]
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data.ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last item, is within ``limit``."""
    for start, length in zip(
        *find_runs(lengths_to_offsets(sizes)[:-1] // limit), strict=True
    ):
        yield slice(int(start), int(start + length))


def chunk_texts(texts: pa.Array, chunk_bytes: int = 2 << 20) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about ``chunk_bytes`` to bound task memory usage."""
    for chunk in chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    ):
        yield texts[chunk]
