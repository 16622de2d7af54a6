"""Helpers for applying vectorized functions to whole texts in size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spinbook.llm.columns import text_or_empty

MEGABYTE = 1024 * 1024
MAX_SLICE_ROWS = 16_384

TextFunction = Callable[[pa.StringArray], Sequence]


def map_texts(
    text: str | Column, func: TextFunction, schema: str, max_slice_bytes: int
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, returning one struct per text.

    ``func`` takes a slice of texts, with nulls replaced by empty strings, and returns one sequence per schema field.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_slices(batch, max_slice_bytes):
                results = zip(func(texts), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(values, f.type) for values, f in results], fields=fields
                )
            # Python workers are reused and would otherwise retain the memory allocated for their largest batch.
            pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, struct_type)(text_or_empty(text))


def iter_slices(texts: pa.Array, max_slice_bytes: int) -> Iterator[pa.StringArray]:
    """Yield consecutive slices of at most ``max_slice_bytes`` bytes and ``MAX_SLICE_ROWS`` rows.

    A text that exceeds the byte limit gets its own slice.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_slice_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + MAX_SLICE_ROWS)
        yield texts[start:stop].cast(pa.string())
        start = stop


def to_byte_buffer(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the UTF-8 bytes of all texts, and the offsets that delimit each text in it."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the vocabulary, each word's index in it, and each text's word offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(word_lists.values).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy()
    encoded = word_lists.values.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        offsets - np.flatnonzero(~is_nonempty).searchsorted(offsets),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment delimited by consecutive ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])
