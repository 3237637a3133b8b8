"""Read numbered records from text files of any size.

Spark's text and CSV sources neither number lines nor split a file whose quoted fields contain line
breaks. Here a large file is split into byte ranges that are scanned in parallel: whether a line feed
ends a record depends only on the parity of the quote count before it, so each range counts its
record terminators for both parities. A window over these counts then gives the offset and number
of each range's first record. Small files skip this scan.

A record ends at an unquoted line feed. Trailing bytes without a terminator form a final record.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import repartition_across_cores
from quayside.errors import BadFileError
from quayside.operators.per_row import flat_map_rows, map_batches, iter_batch_rows

SPLIT_BYTES = 32 << 20
# An unbalanced quote can turn the rest of a file into one record, so cap the record size that a task will read.
MAX_RECORD_BYTES = 128 << 20

_BATCH_BYTES = 2 << 20
_BATCH_ROWS = 50_000
_HEAD_BYTES = 4096
_LF, _CR = ord("\n"), ord("\r")
_RANGE = ["path", "_begin", "_end", "_before", "_after", "_oversized"]
_PLACE = "struct<path: string, begin: bigint, end: bigint>"
_TALLY = "_quotes bigint, _ends array<bigint>, _first_end array<bigint>, _last_end array<bigint>"


def _find_line_feeds(
    data: bytes, quote: str | None
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the offsets of line feeds after an even and after an odd number of quotes, plus the quote count."""
    byte_values = np.frombuffer(data, np.uint8)
    line_feeds = np.flatnonzero(byte_values == _LF)
    if quote is None:
        return line_feeds, line_feeds[:0], 0
    quote_offsets = np.flatnonzero(byte_values == ord(quote))
    is_odd = (np.searchsorted(quote_offsets, line_feeds) & 1).astype(bool)
    return line_feeds[~is_odd], line_feeds[is_odd], len(quote_offsets)


def _find_record_bounds(
    data: bytes, quote: str | None, strip_cr: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop offsets of the records in ``data``, excluding line terminators."""
    line_feeds = _find_line_feeds(data, quote)[0]
    starts = np.append(0, line_feeds + 1)
    stops = np.append(line_feeds, len(data))
    if strip_cr:
        stops[:-1] -= (line_feeds > 0) & (
            np.frombuffer(data, np.uint8)[line_feeds - 1] == _CR
        )
    return (starts, stops) if starts[-1] < len(data) else (starts[:-1], stops[:-1])


def _records(
    data: bytes, quote: str | None, strip_cr: bool, part: range | None
) -> pa.Array:
    starts, stops = _find_record_bounds(data, quote, strip_cr)
    if part:
        starts, stops = np.minimum(starts + part.start, stops), np.minimum(
            starts + part.stop, stops
        )
    offsets = np.append(np.column_stack([starts, stops]), len(data)).astype(np.int64)
    records_and_separators = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return records_and_separators.take(
        np.arange(0, len(records_and_separators), 2)
    ).cast(pa.binary())


def _split_large_files(files: DataFrame, quote: str | None) -> DataFrame:
    split_bytes = SPLIT_BYTES

    def scan_split(path, size, offset):
        even, odd, quote_count = _find_line_feeds(
            storage.read_range(path, offset, min(offset + split_bytes, size)), quote
        )
        first_ends = [
            offset + int(line_feeds[0]) + 1 if len(line_feeds) else size
            for line_feeds in (even, odd)
        ]
        last_ends = [
            offset + int(line_feeds[-1]) + 1 if len(line_feeds) else 0
            for line_feeds in (even, odd)
        ]
        yield quote_count, [len(even), len(odd)], first_ends, last_ends

    offsets = F.explode(
        F.sequence(F.lit(0), F.col("size_bytes") - 1, F.lit(split_bytes))
    )
    splits_df = repartition_across_cores(
        files.select("path", "size_bytes").distinct().withColumn("_offset", offsets)
    )
    split_stats_df = flat_map_rows(
        splits_df, scan_split, ["path", "size_bytes", "_offset"], _TALLY
    )

    running_window = Window.partitionBy("path").orderBy("_offset")
    quote_parity = (
        (F.sum("_quotes").over(running_window) - F.col("_quotes")) % 2
    ).cast("int")
    is_last_split = F.col("_offset") + split_bytes >= F.col("size_bytes")
    is_unterminated = is_last_split & (F.col("_reach") < F.col("size_bytes"))
    ranges_df = (
        split_stats_df.withColumn("_case", quote_parity)
        .withColumn("_reach", F.max(F.expr("_last_end[_case]")).over(running_window))
        .withColumn(
            "_end",
            F.when(is_last_split, F.col("size_bytes")).otherwise(F.col("_reach")),
        )
        .withColumn("_count", F.expr("_ends[_case]") + is_unterminated.cast("int"))
        .withColumn("_start", F.lag("_end", default=0).over(running_window))
        .withColumn(
            "_oversized", F.expr("_first_end[_case] - _start") > MAX_RECORD_BYTES
        )
        .select(
            "path",
            F.expr("if(_oversized, _first_end[_case], _start) AS _begin"),
            "_end",
            "_count",
            F.expr("if(_oversized, _first_end[_case] - _start, 0) AS _oversized"),
            (F.sum("_count").over(running_window) - F.col("_count")).alias("_before"),
            (
                F.sum("_count").over(Window.partitionBy("path"))
                - F.sum("_count").over(running_window)
            ).alias("_after"),
        )
    )
    return files.join(ranges_df.filter("_count > 0").hint("merge"), "path")


def _split_into_byte_ranges(files: DataFrame, quote: str | None) -> DataFrame:
    """Split files into record-aligned byte ranges, with the number of records before and after each.

    ``_count`` is set only for ranges of large files. It includes any oversized first record, which occupies
    the ``_oversized`` bytes before ``_begin``.
    """
    is_large = F.col("size_bytes") > SPLIT_BYTES
    ranges_df = files.filter(~is_large).selectExpr(
        "*",
        "0L AS _begin",
        "CAST(size_bytes AS bigint) AS _end",
        "CAST(NULL AS bigint) AS _count",
        "0L AS _oversized",
        "0L AS _before",
        "0L AS _after",
    )
    large_files = files.filter(is_large)
    return (
        ranges_df
        if large_files.isEmpty()
        else ranges_df.unionByName(_split_large_files(large_files, quote))
    )


def _get_oversized_locations(ranges: pa.RecordBatch) -> pa.StructArray:
    start_offsets = ranges["_begin"].to_numpy() - ranges["_oversized"].to_numpy()
    return pa.StructArray.from_arrays(
        [ranges["path"], start_offsets, ranges["_begin"]], ["path", "begin", "end"]
    )


def _record_too_long_error(path: str, record_no: int) -> BadFileError:
    return BadFileError(f"record {record_no} of {path} is too long to be read")


def read_records(
    files: DataFrame,
    keep: Sequence[str],
    quote: str | None = None,
    strip_cr: bool = True,
    part: range | None = None,
    oversized_as_null: bool = False,
) -> DataFrame:
    """Read the listed files into the ``keep`` columns, ``record_no`` (1-based), ``records_after`` and ``raw``.

    ``raw`` holds the record's bytes without the line terminator; ``strip_cr`` also strips a carriage return
    before the line feed. Without ``quote``, every line is a record. With ``part``, only that byte range
    of each record is sent to the JVM. A record larger than ``MAX_RECORD_BYTES`` fails the job unless
    ``oversized_as_null`` is set. In that case ``raw`` is null, and an extra ``oversized`` column locates the
    record for quarantine by ``path`` and byte offsets ``begin`` and ``end``, including the line terminator.
    """

    def read_ranges(batch):
        for row_index, (
            path,
            begin,
            end,
            num_before,
            num_after,
            oversized_bytes,
        ) in enumerate(iter_batch_rows(batch, _RANGE)):
            if oversized_bytes and not oversized_as_null:
                raise _record_too_long_error(path, num_before + 1)
            records = _records(
                storage.read_range(path, begin, end), quote, strip_cr, part
            )
            if oversized_bytes:
                records = pa.concat_arrays([pa.nulls(1, records.type), records])
            positions = np.arange(1, len(records) + 1)
            yield np.full(
                len(records), row_index
            ), num_before + positions, num_after + len(records) - positions, records

    def build_output_batches(batch, buffer, schema):
        *metadata, records = zip(*buffer)
        source_indices, record_no, records_after = map(np.concatenate, metadata)
        records = pa.concat_arrays(records)
        for start in range(0, len(records), _BATCH_ROWS):
            row_slice = slice(start, start + _BATCH_ROWS)
            passthrough_columns = [
                batch.column(name).take(source_indices[row_slice]) for name in keep
            ]
            columns = [
                *passthrough_columns,
                record_no[row_slice],
                records_after[row_slice],
                records[row_slice],
            ]
            if oversized_as_null:
                is_valid = records[row_slice].is_valid().to_numpy(zero_copy_only=False)
                columns.append(
                    _get_oversized_locations(batch).take(
                        pa.array(source_indices[row_slice], mask=is_valid)
                    )
                )
            yield pa.record_batch(columns, schema=schema)

    def read_partition(batches, schema):
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for chunk in read_ranges(batch):
                buffer.append(chunk)
                buffered_bytes += chunk[-1].get_total_buffer_size()
                if buffered_bytes >= _BATCH_BYTES:
                    yield from build_output_batches(batch, buffer, schema)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield from build_output_batches(batch, buffer, schema)

    ranges_df = repartition_across_cores(
        _split_into_byte_ranges(files, quote).select(*dict.fromkeys([*keep, *_RANGE]))
    )
    ddl = "record_no bigint, records_after bigint, raw binary"
    return map_batches(
        ranges_df,
        read_partition,
        keep,
        f"{ddl}, oversized {_PLACE}" if oversized_as_null else ddl,
    )


def with_record_count(
    files: DataFrame, quote: str | None = None, header_records: int = 1
) -> DataFrame:
    """Add ``record_count`` to a file listing: the number of records after the header, never negative."""

    def count_records(path, end, count, num_after):
        total = (
            count + num_after
            if count
            else len(
                _find_record_bounds(storage.read_range(path, 0, end), quote, False)[0]
            )
        )
        yield (max(total - header_records, 0),)

    first_ranges_df = repartition_across_cores(
        _split_into_byte_ranges(files, quote).filter("_before = 0")
    )
    input_columns = ["path", "_end", "_count", "_after"]
    return flat_map_rows(
        first_ranges_df,
        count_records,
        input_columns,
        "record_count bigint",
        keep=files.columns,
    )


def _find_record_end(path: str, begin: int, size: int, quote: str | None) -> int:
    """Return the end offset of the record that starts at ``begin``, without loading all of it into memory."""
    quote_count = 0
    for offset in range(begin, size, SPLIT_BYTES):
        *line_feeds, split_quotes = _find_line_feeds(
            storage.read_range(path, offset, min(offset + SPLIT_BYTES, size)), quote
        )
        if len(terminators := line_feeds[quote_count % 2]):
            return offset + int(terminators[0]) + 1
        quote_count += split_quotes
    return size


def _iter_bounded_records(
    path: str, size: int, quote: str | None, strip_cr: bool
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(record, is_complete)`` pairs. Oversized records are truncated to ``MAX_RECORD_BYTES``."""
    begin = 0
    read_size = min(_HEAD_BYTES, MAX_RECORD_BYTES)
    while begin < size:
        data = chunk = storage.read_range(path, begin, min(begin + read_size, size))
        if begin + read_size < size:
            data = data[: _find_line_feeds(data, quote)[0].max(initial=-1) + 1]
        if not data and read_size >= MAX_RECORD_BYTES:
            yield chunk, False
            begin = _find_record_end(path, begin, size, quote)
        else:
            yield from (
                (data[start:stop], True)
                for start, stop in zip(*_find_record_bounds(data, quote, strip_cr))
            )
            begin = begin + len(data)
            read_size = min(4 * read_size, MAX_RECORD_BYTES)


def iter_records(
    path: str, size: int, quote: str | None = None, strip_cr: bool = True
) -> Iterator[bytes]:
    """Lazily yield a file's records within a task, with limited read-ahead. An oversized record fails the job."""
    for record_no, (record, is_complete) in enumerate(
        _iter_bounded_records(path, size, quote, strip_cr), 1
    ):
        if not is_complete:
            raise _record_too_long_error(path, record_no)
        yield record


def with_record_at(
    files: DataFrame,
    record_no: int,
    quote: str | None = None,
    strip_cr: bool = True,
    followed_by: int = 0,
    first_bytes: int | None = None,
) -> DataFrame:
    """Add record ``record_no`` of each listed file as ``raw``; null unless it and ``followed_by`` more records exist.

    Intended for records near the start of a file. Surrounding records may be any size, but the job fails
    if the requested record is oversized, unless only its ``first_bytes`` are requested.
    """

    def find_record(path, size):
        records = itertools.islice(
            _iter_bounded_records(path, size, quote, strip_cr),
            record_no - 1,
            record_no + followed_by,
        )
        record, is_complete = next(records, (None, True))
        if record is None or sum(1 for _ in records) < followed_by:
            yield (None,)
        elif is_complete or (first_bytes is not None and first_bytes < len(record)):
            yield (record[:first_bytes],)
        else:
            raise _record_too_long_error(path, record_no)

    return flat_map_rows(
        repartition_across_cores(files),
        find_record,
        ["path", "size_bytes"],
        "raw binary",
    )


def count_and_first(data: bytes, quote: str | None) -> tuple[int, bytes | None]:
    """Return the record count and first record of an in-memory file, excluding the header."""
    starts, stops = _find_record_bounds(data, quote, strip_cr=True)
    return (
        (len(starts) - 1, data[starts[1] : stops[1]]) if len(starts) > 1 else (0, None)
    )
