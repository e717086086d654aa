"""Apply vectorised functions to a text column in blocks of a few hundred kilobytes."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 18
# Per-row overhead added to the text size, which also bounds the row count of a block of very short texts.
ROW_BYTES = 128

_UP_TO_SPACE = re.compile(rb".+(?=\s)", re.DOTALL)
_UP_TO_CHARACTER = re.compile(rb".+(?=[^\x80-\xBF])", re.DOTALL)


def blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Batch binary values into blocks of about ``BLOCK_BYTES``, without splitting any value."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    block_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // BLOCK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*block_starts, len(texts)]):
        yield texts[start:end].to_pylist()


def pieces(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the indices of the texts with data remaining, and the next chunk of up to ``BLOCK_BYTES`` from each.

    Chunks end before whitespace where possible, otherwise at a character boundary. An empty text yields one chunk.
    """

    def find_chunk_end(text: bytes, start: int) -> int:
        if (limit := start + BLOCK_BYTES) >= len(text):
            return len(text)
        match = _UP_TO_SPACE.match(text, start, limit + 1) or _UP_TO_CHARACTER.match(
            text, start, limit + 1
        )
        return match.end() if match else limit

    starts = dict.fromkeys(range(len(texts)), 0)
    while starts:
        ends = {
            index: find_chunk_end(texts[index], start)
            for index, start in starts.items()
        }
        yield list(ends), [
            texts[index][starts[index] : end] for index, end in ends.items()
        ]
        starts = {index: end for index, end in ends.items() if end < len(texts[index])}


def map_texts(
    text: Column | str, func: Callable[[list[bytes]], Sequence], schema: str
) -> Column:
    """Map texts to structs. ``func`` takes full UTF-8 texts (null as empty) and returns one sequence per field."""
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for block in blocks(texts):
            columns = [
                pa.array(values, field.type)
                for values, field in zip(func(block), fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(columns, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter on its result and evaluate it twice.
    return F.arrow_udf(process_batch, struct_type).asNondeterministic()(
        F.coalesce(text, F.lit("")).cast("binary")
    )


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list for each of ``num_rows`` rows. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text. Spans must be sorted by ``start``, use code point offsets, and may overlap."""

    def replace_in_text(raw_text: bytes, row_spans: list[dict]) -> str:
        decoded = raw_text.decode(errors="replace")
        segments = []
        cursor = 0
        for span in row_spans:
            if span["start"] >= cursor:
                segments.append(decoded[cursor : span["start"]])
            cursor = max(cursor, span["end"])
        return replacement.join([*segments, decoded[cursor:]])

    def process_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                None if raw_text is None else replace_in_text(raw_text, row_spans)
                for raw_text, row_spans in rows
            ],
            pa.string(),
        )

    affected_text = F.when(F.size(spans) > 0, text.cast("binary"))
    return F.coalesce(F.arrow_udf(process_batch, "string")(affected_text, spans), text)
