"""Write sorted text files with an exact number of records per file.

Spark's ``maxRecordsPerFile`` leaves an undersized file at the end of every task, so this module
splits files by row number instead. Each task writes the files fully contained in its partition, plus
one segment of each file that spans partitions. A second stage concatenates the segments' bytes. This
keeps sorting and formatting parallel even when all rows go to a single file.
"""

import codecs
import itertools
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin, get_shared_folder, repartition_across_cores
from quayside.functions.delimited import Dialect
from quayside.operators.per_row import (
    Batches,
    rows_to_batches,
    flat_map_rows,
    map_batches,
)
from quayside.sinks.files import FINGERPRINT

_UNLIMITED = 1 << 61


@dataclass(frozen=True)
class Framing:
    """The header, record separator, footer, empty-file content and encoding of a text file format."""

    head: str
    between: str
    tail: str
    empty: str
    encoding: str = "utf-8"

    @classmethod
    def delimited(cls, dialect: Dialect, column_names: Sequence[str]) -> "Framing":
        header = dialect.header_line(column_names)
        return cls(header, dialect.line_end, dialect.line_end, header, dialect.encoding)


LINES = Framing(head="", between="\n", tail="\n", empty="")
JSON_ARRAY = Framing(head="[\n", between=",\n", tail="\n]\n", empty="[]\n")


def _slice_string_buffer(strings: pa.Array, start: int, stop: int) -> memoryview:
    """Return a zero-copy view of the bytes of ``strings[start:stop]``, which Arrow stores contiguously."""
    _, offsets_buffer, data = strings.buffers()
    offset_dtype = (
        np.int64 if strings.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer, offset_dtype, count=strings.offset + len(strings) + 1
    )[strings.offset :]
    return memoryview(data or b"")[offsets[start] : offsets[stop]]


def _encode_chunks(
    chunks: Iterable[memoryview], encoding: str, starts_file: bool
) -> Iterator[bytes]:
    if codecs.lookup(encoding).name == "utf-8":
        yield from chunks
        return
    encoder = codecs.getincrementalencoder(encoding)()
    if not starts_file:
        encoder.encode(
            ""
        )  # Discard the byte order mark (BOM), if the encoding has one.
    yield from (encoder.encode(str(chunk, "utf-8")) for chunk in chunks)


def _iter_segment_chunks(batches: Batches) -> Iterator[tuple[dict, memoryview]]:
    """Yield ``(segment, chunk)`` pairs. Only the first row of a segment carries its metadata."""
    segment = None
    for batch in batches:
        segment_metadata = batch.column("segment")
        start_indices = np.flatnonzero(
            segment_metadata.is_valid().to_numpy(zero_copy_only=False)
        ).tolist()
        for start, stop in itertools.pairwise(sorted({0, *start_indices, len(batch)})):
            segment = segment_metadata[start].as_py() or segment
            yield segment, _slice_string_buffer(batch.column("text"), start, stop)


def _write_segment_files(
    batches: Batches, prefix: str, encoding: str
) -> Iterator[dict]:
    for index, (segment, group) in enumerate(
        itertools.groupby(_iter_segment_chunks(batches), itemgetter(0))
    ):
        location = segment["path"] if segment["is_whole"] else f"{prefix}-{index}"
        chunks = _encode_chunks(
            map(itemgetter(1), group), encoding, starts_file=segment["position"] == 0
        )
        yield {
            "file": segment,
            "location": location,
            **storage.write_file(location, chunks)._asdict(),
        }


def _write_segments(
    framed_records: DataFrame, staging_dir: str, encoding: str
) -> DataFrame:
    def write_partition(batches, schema):
        prefix = f"{staging_dir}/{TaskContext.get().taskAttemptId()}"
        return rows_to_batches(_write_segment_files(batches, prefix, encoding), schema)

    segment_type = framed_records.schema["segment"].dataType.simpleString()
    segments = map_batches(
        framed_records,
        write_partition,
        [],
        f"file {segment_type}, location string, {FINGERPRINT}",
    )
    return segments.selectExpr(
        "file.*", "struct(file.position, location, size_bytes, sha256) AS segment"
    )


def _concatenate_segments(
    segments: DataFrame, keys: Sequence[str], empty_content: bytes
) -> DataFrame:
    def assemble_file(path, file_segments):
        if file_segments and file_segments[0]["location"] == path:
            yield file_segments[0]["size_bytes"], file_segments[0]["sha256"]
        else:
            chunks = (
                chunk
                for segment in file_segments
                for chunk in storage.read_chunks(segment["location"])
            )
            yield storage.write_file(path, chunks if file_segments else [empty_content])

    # A file has at most one segment per partition, which bounds the size of collect_list.
    files = (
        repartition_across_cores(segments, "path")
        .groupBy(*keys)
        .agg(
            F.sum("record_count").alias("record_count"),
            F.sort_array(F.collect_list("segment")).alias("parts"),
        )
    )
    return flat_map_rows(
        files,
        assemble_file,
        ["path", "parts"],
        FINGERPRINT,
        keep=[*keys, "record_count"],
    )


def write_parts(
    numbered_rows: DataFrame,
    group_keys: Sequence[str],
    path: Column,
    record: Column,
    framing: Framing,
    batch_size: int | None = None,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Write the output of ``number_rows`` as files of ``batch_size`` records, or as one file per group.

    ``path`` is an expression over ``group_keys`` and ``part_number``, which starts at 0 in each
    group. Groups in ``expected`` get an empty part 0 if they have no rows. Returns one row per file:
    the group keys, ``part_number``, ``path``, ``record_count``, ``size_bytes`` and ``sha256``.
    """
    records_per_file = f"{batch_size or _UNLIMITED}L"
    with_part_bounds = (
        numbered_rows.sortWithinPartitions(*group_keys, "_row_no")
        .select(*group_keys, "_row_no", "_span", record.cast("binary").alias("_record"))
        .selectExpr(
            "*", f"CAST((_row_no - 1) DIV {records_per_file} AS int) AS part_number"
        )
        .selectExpr(
            "*",
            f"part_number * {records_per_file} + 1 AS _first",
            f"least((part_number + 1) * {records_per_file}, _span.total) AS _last",
        )
    )
    segment = F.struct(
        *group_keys,
        "part_number",
        path.alias("path"),
        F.expr("_row_no - _first AS position"),
        F.expr("least(_last, _span.last) - _row_no + 1 AS record_count"),
        F.expr("_span.first <= _first AND _last <= _span.last AS is_whole"),
    )
    text = F.concat(
        F.when(F.expr("_row_no = _first"), framing.head.encode()).otherwise(
            framing.between.encode()
        ),
        "_record",
        F.when(F.expr("_row_no = _last"), framing.tail.encode()).otherwise(b""),
    )
    is_segment_start = F.expr("_row_no = greatest(_first, _span.first)")
    framed_records = with_part_bounds.select(
        F.when(is_segment_start, segment).alias("segment"), text.alias("text")
    )

    staging_dir = storage.OwnFolder(
        get_shared_folder(numbered_rows.sparkSession), "segments"
    )
    try:
        segments = _write_segments(
            framed_records, staging_dir.location, framing.encoding
        )
        if expected is not None:
            first_parts = expected.selectExpr(
                *group_keys, "0 AS part_number", "0L AS record_count"
            )
            segments = segments.unionByName(
                first_parts.withColumn("path", path), allowMissingColumns=True
            )
        return pin(
            _concatenate_segments(
                segments,
                [*group_keys, "part_number", "path"],
                framing.empty.encode(framing.encoding),
            )
        )
    finally:
        staging_dir.discard()


def write_delimited(
    df: DataFrame, output_dir: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Write unordered rows to a new directory as delimited text, one file per partition, without a shuffle.

    Returns ``path``, ``size_bytes`` and ``sha256`` for each file.
    """
    if storage.exists(output_dir):
        raise FileExistsError(output_dir)
    header = dialect.header_line(df.columns).encode()

    def write_partition(batches, schema):
        buffers = (
            _slice_string_buffer(batch.column("text"), 0, len(batch))
            for batch in batches
        )
        path = f"{output_dir}/part-{TaskContext.get().partitionId()}.csv"
        chunks = _encode_chunks(
            itertools.chain([header], buffers), dialect.encoding, starts_file=True
        )
        yield pa.RecordBatch.from_pylist(
            [{"path": path, **storage.write_file(path, chunks)._asdict()}], schema
        )

    lines = df.select(
        F.concat(dialect.record(df.schema), F.lit(dialect.line_end)).alias("text")
    )
    return pin(map_batches(lines, write_partition, [], f"path string, {FINGERPRINT}"))
