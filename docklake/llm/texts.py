"""Arrow and numpy helpers for work on whole texts inside tasks.

A task works through its texts in slices of bounded size. A text is never cut, so one that is longer than a slice gets
a slice to itself, and a task's memory follows the longest text rather than the size of its input.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

MAX_SLICE_BYTES = 2**18

_RELEASE_BYTES = 2**22

_ROW_BYTES = 256
"""What a row counts for besides its text, so that a slice of tiny texts has a bounded number of rows too."""

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_slices(values: pa.Array, max_bytes: int = MAX_SLICE_BYTES) -> Iterator[slice]:
    """Cut an array of strings or bytes into runs of up to ``max_bytes``, or of a single longer value."""
    bounds = sizes_to_offsets(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_BYTES
    )
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        if (
            stop == len(values)
            or bounds[stop] // _RELEASE_BYTES > bounds[start] // _RELEASE_BYTES
        ):
            # Left alone, the allocators would pile up what slices have freed, and keep it while the worker idles.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()
        start = stop


def map_text_slices(
    function: Callable[[pa.Array], pa.Array],
    text: Column | str,
    data_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """A column computed by ``function`` from slices of ``text``, with null read as the empty text."""

    def over_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(texts[part].fill_null(""))
                for part in iter_slices(texts, max_bytes)
            ]
        )

    return arrow_udf(over_slices, data_type)(text)


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """Add each field of a struct as a column, in place of any column of the same name."""
    return rows.withColumns(
        {name: record[name] for name in rows.select(record).schema[0].dataType.names}
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these sizes starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values end to end, and their offsets. The bytes are not copied."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hash64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys into values that pass for independent random ones."""
    keys = keys + np.uint64(_GOLDEN_GAMMA)
    keys = (keys ^ (keys >> 30)) * np.uint64(_SPLITMIX_MULTIPLIERS[0])
    keys = (keys ^ (keys >> 27)) * np.uint64(_SPLITMIX_MULTIPLIERS[1])
    return keys ^ (keys >> 31)


def make_span_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from the starts and ends of spans to 64-bit hashes that depend only on the symbols in each span."""
    powers = np.full(len(symbols) + 1, _GOLDEN_GAMMA, np.uint64).cumprod()
    sums = np.zeros_like(powers)
    np.cumsum((symbols + np.uint64(1)) * powers[:-1], out=sums[1:])
    undo_length = np.uint64(pow(_GOLDEN_GAMMA, -len(symbols), 2**64))
    return lambda starts, ends: mix_hash64(
        (sums[ends] - sums[starts]) * powers[len(symbols) - starts] * undo_length
    )


class CodePointBuffer:
    """The code points of some texts end to end, each text between two spaces."""

    def __init__(self, texts: pa.Array) -> None:
        padded = [
            f" {text.decode(errors='replace')} "
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        self.offsets = sizes_to_offsets([len(text) for text in padded])
        self._points = np.frombuffer(
            "".join(padded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self._points))

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """The value of ``function`` for every character. It is called once per distinct one."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [function(chr(point)) for point in self._alphabet]
        return table.take(self._points)


def lower_case(character: str) -> int:
    return ord(character.lower()[0])


class TermSpans(NamedTuple):
    """The terms of some texts as spans. Those of text ``i`` are ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hash_spans: Callable[[np.ndarray, np.ndarray], np.ndarray]


def extract_terms(texts: pa.Array, kind_of: Callable[[str], int]) -> TermSpans:
    """A term is a run of characters of one kind other than 0, the kind of a space. Hashes disregard case."""
    characters = CodePointBuffer(texts)
    kinds = characters.map(kind_of, np.int8)
    edges = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    starts = edges[kinds[edges] != 0]
    ends = edges[kinds[edges - 1] != 0]
    hash_spans = make_span_hasher(characters.map(lower_case, np.uint64))
    return TermSpans(
        starts, ends, np.searchsorted(starts, characters.offsets), hash_spans
    )
