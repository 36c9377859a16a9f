"""Represent a chunk of texts as flat arrays of bytes, words or code points to avoid per-word Python overhead."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
ASCII_WHITE_SPACE = b" \t\n\v\f\r"


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its n + 1 offsets."""
    _, offsets_buffer, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the zero-copy inverse of ``buffers``."""
    arrow_buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, arrow_buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix_scalar, suffix_scalar, separator = (
        pa.scalar(value, texts.type) for value in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix_scalar, texts, suffix_scalar, separator)


class NormalizedWords(NamedTuple):
    """The words of a chunk of texts, with ASCII letters lowercased and a single space after each word."""

    data: np.ndarray
    bounds: np.ndarray  # word offsets into ``data``
    first: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    origins: (
        np.ndarray
    )  # byte offset of each word in the original texts, concatenated with a newline after each

    def strings(self) -> pa.Array:
        """Return each word, including its trailing space."""
        return from_buffers(self.data, self.bounds)

    def texts(self) -> pa.Array:
        """Return each text in normalized form."""
        return from_buffers(self.data, self.bounds[self.first])


def split_words(
    texts: pa.Array, separators: bytes = ASCII_WHITE_SPACE
) -> NormalizedWords:
    """Split texts on runs of ``separators``, which must be ASCII and include space and newline."""
    raw_bytes, text_offsets = buffers(wrap_texts(texts, "", "\n"))
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    keep_mask = data != SPACE
    boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    keep_mask[ends] = True
    return NormalizedWords(
        data[keep_mask],
        sizes_to_bounds(ends - starts + 1),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the text offsets, with a newline added at both ends of each text."""
    padded = wrap_texts(texts, "\n", "\n")
    code_points = np.frombuffer(
        buffers(padded)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_bounds(pc.utf8_length(padded).to_numpy())


def normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase the letters of any script and replace all other code points with a space."""
    return _build_lowercase_table().take(code_points)


@cache
def _build_lowercase_table() -> np.ndarray:
    letters = list(filter(str.isalpha, map(chr, range(sys.maxunicode + 1))))
    table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    table[list(map(ord, letters))] = [ord(letter.lower()[0]) for letter in letters]
    return table
