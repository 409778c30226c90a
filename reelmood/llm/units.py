"""Flat byte and word representations of text batches, for vectorised processing within a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmood.functions.batches import lengths_to_offsets

Texts = pa.Array | pa.ChunkedArray

SPACE = ord(" ")
SLICE_BYTES = 1 << 20
# Words up to this length use the vectorised hash, which reads eight bytes at a time.
SHORT_WORD_BYTES = 32

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(256)
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7f\pL\pM\pN]+"


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense zero-based ids, in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` to one value by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects the high bits."""
    mixed = values >> np.uint64(29)
    mixed ^= values
    mixed *= _GOLDEN_RATIO
    return mixed


def compute_ngram_hashes(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in ``codes``."""
    return mix64(
        reduce_sliding_windows(
            codes.astype(np.uint64), ngram_size, lambda a, b: mix64(a) + b
        )
    )


def compute_ngram_ids(ids: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a collision-free id for each n-gram in the dense ``ids``."""
    return reduce_sliding_windows(ids, ngram_size, lambda a, b: factorize(a << 32 | b))


def iter_chunk_bounds(
    offsets: np.ndarray, chunk_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of consecutive lists, each with up to ``chunk_size`` elements plus its last list."""
    starts = np.flatnonzero(is_run_start(offsets[:-1] // chunk_size)).tolist()
    return zip(starts, [*starts[1:], len(offsets) - 1])


def iter_batch_slices(texts: Texts, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` to keep intermediate arrays small."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    return (
        slice(start, end) for start, end in iter_chunk_bounds(offsets, target_bytes)
    )


def to_binary_array(
    data: bytes | np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Return a zero-copy binary array of ``data`` split at the given byte offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: Texts) -> tuple[bytes, np.ndarray]:
    """Return the values' concatenated bytes and offsets, including the end. Nulls count as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return b"", offsets
    _, offsets_buffer, data_buffer = values.buffers()
    start = np.frombuffer(offsets_buffer, np.int64, 1, 8 * values.offset)[0]
    return data_buffer.slice(start, offsets[-1]).to_pybytes(), offsets


def read_uint64_windows(data: bytes, byte_order: str) -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end of ``data``."""
    return np.ndarray(len(data), f"{byte_order}u8", data + bytes(8), strides=(1,))


class ByteUnits:
    """The UTF-8 bytes of a text batch. Text ``i`` spans units ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: Texts) -> None:
        self.data, self.bounds = flatten_bytes(texts)

    def codes(self) -> np.ndarray:
        """Return an integer code per unit that is stable across batches."""
        return np.frombuffer(self.data, np.uint8)

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each range of units."""
        return _pieces(self.data, starts, ends)

    def only(self, mask: np.ndarray) -> pa.Array:
        """Filter each text to the units selected by ``mask``."""
        return to_binary_array(
            self.codes()[mask], lengths_to_offsets(mask)[self.bounds]
        )


class WordUnits:
    """A text batch split on ASCII whitespace, with the same interface as :class:`ByteUnits`.

    ``data`` holds each word followed by one space; ``starts`` holds the word and end offsets.
    """

    def __init__(
        self, texts: Texts, translation_table: bytes = _WHITESPACE_TO_SPACE
    ) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" "
        )
        data, offsets = flatten_bytes(space_terminated)
        characters = np.frombuffer(data.translate(translation_table), np.uint8)
        in_word = characters != SPACE
        prev_in_word = np.roll(in_word, 1)
        self.bounds = np.searchsorted(np.flatnonzero(in_word > prev_in_word), offsets)
        normalised = characters[in_word | prev_in_word]
        self.data = normalised.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(normalised == SPACE) + 1])

    @classmethod
    def folded(cls, texts: Texts) -> WordUnits:
        """Split texts into lowercase alphanumeric words."""
        lowercased = pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
        )
        return cls(lowercased, _ASCII_PUNCTUATION_TO_SPACE)

    def spellings(self) -> pa.Array:
        """Return each word with its trailing space."""
        return to_binary_array(self.data, self.starts)

    def ids(self) -> np.ndarray:
        """Return a collision-free id per word, valid only within this batch."""
        return factorize(self.spellings())

    def codes(self) -> np.ndarray:
        starts = self.starts[:-1]
        lengths = np.diff(self.starts)
        chunks = read_uint64_windows(self.data, "<")
        hashes = mix64(mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]))
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunk = (
                chunks[starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(mix64(hashes[pending_indices] ^ chunk))
            pending_indices = pending_indices[remaining_bytes > 8]
        long_words = self.passages(pending_indices, pending_indices + 1).to_pylist()
        hashes[pending_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, long_words), np.uint64, len(long_words)
        )
        return hashes

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return _pieces(self.data, self.starts[starts], self.starts[ends])

    def only(self, mask: np.ndarray) -> pa.Array:
        lengths = np.diff(self.starts)
        data = np.frombuffer(self.data, np.uint8)[np.repeat(mask, lengths)]
        return pc.binary_slice(
            to_binary_array(data, lengths_to_offsets(lengths * mask)[self.bounds]),
            0,
            -1,
        )


Units = ByteUnits | WordUnits


def get_ngram_positions(
    text_offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each n-gram that lies within a single text."""
    counts = np.maximum(np.diff(text_offsets) - ngram_size + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        text_offsets[:-1], counts
    )


def _pieces(data: bytes, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.array(
        [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
