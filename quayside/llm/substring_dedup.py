"""Substring deduplication: remove every long byte string that repeats in a corpus, using sharded suffix arrays.

1. Split all texts into fragments in one pass (see ``fragments``), keeping only their positions and hashes.
2. Keep fragments with repeated anchors, as a window can repeat only if its anchor does. Deduplicate and count them.
3. Re-read only those fragments and shuffle by anchor. Each shard builds a suffix array to find its repeated windows.
4. Join the results back to every occurrence of each fragment and merge them into spans per text.

A hot anchor with too many distinct fragments, e.g. at the edge of a very common passage, would skew its
shard. Its fragments go through the same steps again with whole windows as anchors, which cannot be hot.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.functions.binding import let
from quayside.llm.fragments import extract_fragments, find_repeated_windows
from quayside.llm.groups import map_arrays, map_groups
from quayside.llm.texts import TextBlock, block_rows, unique_column_name, remove_spans
from quayside.operators.joins import broadcast_if_small, lookup_join

MIN_LENGTH = 400
MAX_ANCHOR_FRAGMENTS = 256

_CONTENT_KEYS = ["anchor", "digest"]


def _extract_fragment_occurrences(
    texts: DataFrame, window_length: int, anchor_length: int
) -> DataFrame:
    def extract_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for rows in block_rows(batch["content"]):
                text_indices, *columns = extract_fragments(
                    TextBlock(batch["content"][rows]), window_length, anchor_length
                )
                yield [batch["source"][rows].take(text_indices), *columns]

    source_type = texts.schema["source"].dataType.simpleString()
    schema = f"source {source_type}, start int, windows int, anchor_offset int, anchor long, digest long, repeats int"
    return store(map_arrays(texts, schema, extract_from_batches))


def _search_shards(fragments: DataFrame, window_length: int) -> DataFrame:
    def search_shard(shard: pa.RecordBatch, _: np.ndarray) -> list:
        offsets = shard["anchor_offset"].to_numpy()
        copies = shard["copies"].to_numpy()
        rows, starts, ends = find_repeated_windows(
            TextBlock(shard["content"]), offsets, copies, window_length
        )
        return [shard["anchor"].take(rows), shard["digest"].take(rows), starts, ends]

    shuffle_input = fragments.select(
        *_CONTENT_KEYS, "anchor_offset", "copies", "content"
    )
    return map_groups(
        shuffle_input,
        ["anchor"],
        "anchor long, digest long, first int, end int",
        search_shard,
    )


def _search_hot_anchors(fragments: DataFrame, window_length: int) -> DataFrame:
    """Search fragments as standalone texts. Duplicated fragments are included twice so they match themselves."""
    replicated = fragments.select(
        "*",
        F.explode(F.array_repeat(F.lit(0), F.least("copies", F.lit(2)).cast("int"))),
    )
    texts = store(
        replicated.select(F.struct(*_CONTENT_KEYS).alias("source"), "content")
    )
    return _merge_ranges(
        _find_repeated_runs(texts, window_length, window_length, None), "first", "end"
    ).select("source.*", "first", "end")


def _distinct_fragments(occurrences: DataFrame) -> DataFrame:
    representative = F.min(
        F.struct("source", "start", "windows", "anchor_offset")
    ).alias("example")
    fragment_counts = occurrences.groupBy(*_CONTENT_KEYS).agg(
        representative, F.sum("repeats").alias("copies")
    )
    return store(fragment_counts.select(*_CONTENT_KEYS, "copies", "example.*"))


def _with_contents(
    fragments: DataFrame, texts: DataFrame, window_length: int
) -> DataFrame:
    """Add each fragment's ``content`` from its source text. Each text that has fragments is shuffled only once."""
    locations = F.collect_list(F.struct(*fragments.drop("source").columns)).alias(
        "places"
    )
    source_texts = texts.join(
        broadcast_if_small(store(fragments.select("source").distinct())),
        "source",
        "left_semi",
    )
    joined = source_texts.dropDuplicates(["source"]).join(
        fragments.groupBy("source").agg(locations).hint("merge"), "source"
    )

    def add_content(text: Column, location: Column) -> Column:
        return location.withField(
            "content",
            text.substr(location["start"] + 1, location["windows"] + window_length - 1),
        )

    return joined.select(
        F.inline(
            let(
                F.col("content"),
                lambda text: F.transform("places", lambda loc: add_content(text, loc)),
            )
        )
    )


def _search_fragments(
    fragments: DataFrame,
    texts: DataFrame,
    window_length: int,
    max_fragments: int | None,
) -> DataFrame:
    """Return the runs of repeated windows in each distinct fragment."""
    with_content = _with_contents(fragments, texts, window_length)
    if max_fragments is not None:
        hot_anchors = store(
            fragments.groupBy("anchor")
            .count()
            .filter(F.col("count") > max_fragments)
            .drop("count")
        )
        if not hot_anchors.isEmpty():
            with_content = store(with_content)
            regular, skewed = (
                lookup_join(with_content, hot_anchors, ["anchor"], how)
                for how in ("left_anti", "left_semi")
            )
            return _search_shards(regular, window_length).union(
                _search_hot_anchors(skewed, window_length)
            )
    return _search_shards(with_content, window_length)


def _find_repeated_runs(
    texts: DataFrame, window_length: int, anchor_length: int, max_fragments: int | None
) -> DataFrame:
    """For texts ``(source, content)``, return runs ``(source, first, end)`` of offsets where repeated windows start."""
    occurrences = _extract_fragment_occurrences(texts, window_length, anchor_length)
    repeated_anchors = store(
        occurrences.groupBy("anchor")
        .agg(F.sum("repeats").alias("total"))
        .filter("total > 1")
        .select("anchor")
    )
    occurrences = store(
        lookup_join(occurrences, repeated_anchors, ["anchor"], "left_semi")
    )
    fragment_runs = store(
        _search_fragments(
            _distinct_fragments(occurrences), texts, window_length, max_fragments
        )
    )
    runs = lookup_join(occurrences, fragment_runs, _CONTENT_KEYS, "inner")
    return runs.selectExpr(
        "source",
        "start + first AS first",
        "start + end + (repeats - 1) * windows AS end",
    )


def _merge_ranges(ranges: DataFrame, start_column: str, end_column: str) -> DataFrame:
    """Merge overlapping or adjacent ranges within each ``source``."""
    window_spec = Window.partitionBy("source").orderBy(start_column, end_column)
    prev_max_end = F.max(end_column).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_starts = ranges.withColumn(
        "opens",
        F.when(
            prev_max_end.isNull() | (prev_max_end < F.col(start_column)),
            F.col(start_column),
        ),
    )
    islands = island_starts.withColumn("island", F.max("opens").over(window_spec))
    return islands.groupBy("source", F.col("island").alias(start_column)).agg(
        F.max(end_column).alias(end_column)
    )


def find_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    max_anchor_fragments: int = MAX_ANCHOR_FRAGMENTS,
) -> DataFrame:
    """Add ``repeat_spans`` (repeated substrings of at least ``min_length`` bytes) and ``kept_bytes`` (the remainder).

    A substring is repeated if it also starts at another position in the same or any other ``text``; all occurrences
    are removed. Spans are maximal, use zero-based UTF-8 byte offsets, and may end inside a multi-byte character.

    Returns one row per input row, regardless of ``doc_id`` and other column values. Existing output columns are
    overwritten. Null and empty texts have empty ``kept_bytes``; long texts are not truncated. Duplicate rows
    count as repeats of each other.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    source = F.struct(
        F.xxhash64("doc_id").alias("id_hash"), F.xxhash64(content).alias("text_hash")
    )
    texts = docs.select(source.alias("source"), content.alias("content"))
    runs = _find_repeated_runs(
        texts, min_length, max(1, min_length // 4), max_anchor_fragments
    )

    spans = _merge_ranges(
        runs.selectExpr("source", "first AS start", f"end + {min_length - 1} AS end"),
        "start",
        "end",
    )
    join_key = unique_column_name(docs, "source")
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    spans = store(
        spans.groupBy("source").agg(sorted_spans).toDF(join_key, "repeat_spans")
    )
    joined = (
        docs.drop("repeat_spans")
        .withColumn(join_key, source)
        .join(broadcast_if_small(spans), join_key, "left")
    )
    joined = joined.drop(join_key).withColumn(
        "repeat_spans", F.coalesce("repeat_spans", F.array())
    )
    return joined.withColumn(
        "kept_bytes", remove_spans(content, F.col("repeat_spans")).cast("binary")
    )
