"""Task-level text processing: size-bounded text blocks, word tokenization and word hashing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.cluster import ship_package
from quayside.functions.binding import let
from quayside.functions.delimited import column_named
from quayside.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from quayside.operators.per_row import settle_worker, use_small_batches

BLOCK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def build_word_byte_table(separators: bytes) -> bytes:
    """Build the lookup table that :meth:`TextBlock.words` uses to tell word bytes from separators."""
    return bytes(byte not in separators for byte in range(256))


NOT_WHITE_SPACE = build_word_byte_table(b" \t\n\v\f\r")


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte ranges to 64 bits, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) >> 3
    offsets = lengths_to_offsets(extra_chunks)
    skip = 8 * (np.arange(1, offsets[-1] + 1) - np.repeat(offsets[:-1], extra_chunks))
    span_ids = np.repeat(long_spans, extra_chunks)
    chunks = (
        uint64_view[starts[span_ids] + skip]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - skip, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(mix64(chunks) + skip.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )
    return mix64(hashes)


def view_as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow string array over contiguous byte ranges."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """The words of a block as byte ranges of ``block.data``, grouped per text by ``offsets``."""

    block: "TextBlock"
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return span_hashes(self.block.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.block.data)
        )
        return view_as_strings(self.block.data, boundaries).take(
            np.arange(0, 2 * len(self.starts), 2)
        )


class TextBlock:
    """Complete texts stored in one contiguous UTF-8 buffer. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array | Sequence[str | None]):
        texts = (
            texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())
        )
        texts = texts.cast(pa.large_string(), safe=False).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        # Rebuild the array: Arrow's case conversion misreads a cast slice whose offsets do not start at 0.
        self.texts = view_as_strings(self.data, self.offsets)

    def __len__(self) -> int:
        return len(self.texts)

    def lower(self) -> "TextBlock":
        """Lowercase ASCII letters only, which preserves byte offsets."""
        return TextBlock(pc.ascii_lower(self.texts))

    def wrapped(self, before: str = "", after: str = "") -> "TextBlock":
        before, after, separator = (
            pa.scalar(part, pa.large_string()) for part in (before, after, "")
        )
        return TextBlock(
            pc.binary_join_element_wise(before, self.texts, after, separator)
        )

    def translated(self, table: bytes) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def character_starts(self) -> np.ndarray:
        """Return the byte offset of every code point, followed by the end offset of the buffer."""
        return np.append(np.flatnonzero((self.data & 0xC0) != 0x80), len(self.data))

    def words(self, table: bytes = NOT_WHITE_SPACE) -> Words:
        """Split the texts into words. Positions refer to a copy of the block with a newline after each text."""
        block = self.wrapped(after="\n")
        boundaries = np.flatnonzero(
            np.diff(block.translated(table).view(bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return Words(block, starts, ends, np.searchsorted(starts, block.offsets))


def block_rows(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of at most ``block_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[TextBlock]:
    """Yield the ``text`` column of a partition block by block."""
    for batch in batches:
        for row_slice in block_rows(batch["text"], block_bytes):
            yield TextBlock(batch["text"][row_slice])


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def annotate(
    docs: DataFrame,
    output_ddl: str,
    analyse: Callable[..., Sequence],
    *input_cols: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``output_ddl`` without a shuffle, replacing existing columns of the same names.

    ``analyse`` receives a :class:`TextBlock` and the corresponding slices of ``input_cols``, and returns
    one array per output column. All other columns stay in the JVM.
    """
    ship_package(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_schema(schema))

    def analyse_batch(texts: pa.Array, *input_arrays: pa.Array) -> pa.Array:
        settle_worker()
        chunks = []
        for row_slice in block_rows(texts, block_bytes):
            results = analyse(
                TextBlock(texts[row_slice]),
                *(array[row_slice] for array in input_arrays),
            )
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    results = F.arrow_udf(analyse_batch, schema)(valid_text(), *input_cols)
    output_names = {name.lower() for name in schema.names}
    passthrough_cols = [
        column_named(name) for name in docs.columns if name.lower() not in output_names
    ]
    # Wrapping the UDF in a generator evaluates it once, however many filters and projections use its results.
    return docs.select(*passthrough_cols, F.inline(F.array(results)))


def remove_spans(value: Column, spans: Column) -> Column:
    """Remove sorted, disjoint ``(start, end)`` spans and return the remainder as a string.

    Positions are zero-based: code points if ``value`` is a string, bytes if it is binary.
    """

    def concat_remaining(text: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(text)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: text.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(parts, "")

    return F.when(F.size(spans) > 0, let(value, concat_remaining)).otherwise(
        value.cast("string")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
