"""Flat NumPy views of Arrow string and list arrays, for vectorized processing within tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ASCII_SPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``max_size``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts, about ``max_bytes`` each, to bound task memory usage."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous UTF-8 data buffer and the offsets for non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``offsets``, given in elements, not bytes."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, flattened in input order."""

    values: pa.Array
    counts: np.ndarray
    # The text buffer, with byte offsets for each text's start and each word's start and end.
    content: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = ASCII_SPACE) -> "Words":
        """Lowercase A-Z and split on ASCII ``separators``, dropping empty tokens."""
        lowered = pc.ascii_lower(texts)
        empty, delimiter = pa.array(["", chr(separators[0])], lowered.type)
        content, offsets = get_text_buffers(
            pc.binary_join_element_wise(lowered, empty, delimiter)
        )
        table = bytes(byte not in separators for byte in range(256))
        raw = content.tobytes()
        edges = np.flatnonzero(
            np.diff(np.frombuffer(raw.translate(table), bool), prepend=False)
        )
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
        values = binary_array(word_bytes, lengths_to_offsets(ends - starts))
        counts = np.diff(np.searchsorted(starts, offsets))
        return cls(values, counts, content, offsets, starts, ends)

    def code_points(self, text_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Convert byte ``offsets`` in ``content`` to code point offsets within the given texts."""
        continuations = np.flatnonzero(self.content & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        extra_bytes = np.searchsorted(continuations, offsets) - np.searchsorted(
            continuations, starts
        )
        return offsets - starts - extra_bytes
