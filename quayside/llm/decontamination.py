"""Detect benchmark contamination in training texts using a word-level FM-index per shard.

The corpus is never shuffled: each task indexes its texts shard by shard and searches them for the
benchmark's word windows (n-grams). A benchmark larger than ``batch_bytes`` is processed in multiple passes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.llm.arrays import (
    concat_ranges,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    segment_sums,
    sorted_distinct,
    to_span_list_array,
)
from quayside.llm.fm_index import FMIndex
from quayside.llm.texts import (
    TextBlock,
    Words,
    annotate,
    remove_spans,
    build_word_byte_table,
)

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
SHARD_BYTES = 2 << 20
BATCH_BYTES = 16 << 20

# After lowercasing, words consist of digits, letters and any non-ASCII characters.
_WORD_BYTES = build_word_byte_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
_TEXT_END, _FIRST_WORD = 1, 2
_SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class _Windows:
    """Benchmark items encoded as ``vocabulary`` indices, with each window's start in ``words``, length and item."""

    vocabulary: pa.Array
    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, batch: pa.Table, window: int) -> "_Windows":
        words = TextBlock(batch["text"].combine_chunks()).lower().words(_WORD_BYTES)
        encoded = words.strings().dictionary_encode()
        word_counts = np.diff(words.offsets)
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - window + 1, 1), 0
        )
        items = segment_ids(lengths_to_offsets(window_counts))
        fields = (
            concat_ranges(words.offsets[:-1], window_counts),
            np.minimum(word_counts, window)[items],
            items,
        )
        int32_fields = (values.astype(np.int32) for values in fields)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            *int32_fields,
            batch["item_id"].to_pylist(),
        )


def _find_occurrences(
    words: Words, windows: _Windows
) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Index and search a shard, returning the matched word ranges and the item ids found in each text."""
    encoded = words.strings().dictionary_encode()
    text_count = len(words.offsets) - 1
    index = FMIndex(
        np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _TEXT_END
        )
    )

    symbols = (
        pc.index_in(windows.vocabulary, encoded.dictionary)
        .fill_null(-1)
        .to_numpy()[windows.words]
    )
    missing_cumsum = lengths_to_offsets(symbols < 0)
    candidates = np.flatnonzero(
        missing_cumsum[windows.starts]
        == missing_cumsum[windows.starts + windows.lengths]
    )
    lows, highs = index.search(
        symbols + _FIRST_WORD, windows.starts[candidates], windows.lengths[candidates]
    )
    matched_windows = candidates[lows < highs]

    # Identical windows match the same index rows, so deduplicate them to locate each only once.
    matches = np.column_stack([lows, highs - lows, windows.lengths[candidates]])[
        lows < highs
    ]
    phrases, window_to_phrase = np.unique(matches, axis=0, return_inverse=True)
    lows, counts, lengths = phrases.T
    positions = index.locate(concat_ranges(lows, counts))
    phrase_ids = segment_ids(lengths_to_offsets(counts))
    text_ids = np.searchsorted(words.offsets[1:] + np.arange(text_count), positions)

    items_by_phrase = defaultdict(set)
    items_by_text = [set() for _ in range(text_count)]
    for phrase_id, item in zip(
        window_to_phrase.tolist(), windows.items[matched_windows].tolist()
    ):
        items_by_phrase[phrase_id].add(windows.item_ids[item])
    for pair_key in sorted_distinct(phrase_ids * text_count + text_ids).tolist():
        items_by_text[pair_key % text_count] |= items_by_phrase[pair_key // text_count]
    return (
        positions - text_ids,
        positions - text_ids + lengths[phrase_ids],
        [ids - {None} for ids in items_by_text],
    )


def _search_shard(
    windows: _Windows,
    shard: TextBlock,
    previous_items: pa.Array,
    previous_spans: pa.Array,
) -> list:
    """Search a shard and merge its matches with those from previous passes into removal spans."""
    words = shard.lower().words(_WORD_BYTES)
    match_starts, match_ends, items_by_text = _find_occurrences(words, windows)

    char_starts = words.block.character_starts()
    text_offsets = np.searchsorted(char_starts, words.block.offsets)
    spans = previous_spans.flatten()
    base_offsets = np.repeat(text_offsets[:-1], previous_spans.value_lengths())
    previous_ranges = (
        char_starts[base_offsets + spans.field(name).to_numpy()]
        for name in ("start", "end")
    )
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    for bounds, previous_bounds, delta in zip(
        (match_starts, match_ends), previous_ranges, (1, -1)
    ):
        np.add.at(
            coverage_deltas,
            np.append(bounds, np.searchsorted(words.starts, previous_bounds)),
            delta,
        )
    is_hit = np.cumsum(coverage_deltas[:-1]) > 0

    hits = np.flatnonzero(is_hit)
    text_ids = np.searchsorted(words.offsets, hits, "right") - 1
    is_start = run_start_mask(hits - np.arange(len(hits)), text_ids)
    text_ids, bounds = text_ids[is_start], (
        words.starts[hits[is_start]],
        words.ends[hits[np.roll(is_start, -1)]],
    )
    starts, ends = (
        np.searchsorted(char_starts, byte_offsets) - text_offsets[text_ids]
        for byte_offsets in bounds
    )
    return [
        np.diff(words.offsets),
        segment_sums(is_hit, words.offsets),
        [
            sorted(new.union(old))
            for new, old in zip(items_by_text, previous_items.to_pylist())
        ],
        to_span_list_array(
            np.searchsorted(text_ids, np.arange(len(shard) + 1)), starts, ends
        ),
    ]


def _batches(
    benchmark: DataFrame, batch_bytes: int, seed: int = 0
) -> Iterator[pa.Table]:
    """Collect distinct items in batches, hash-partitioning until each fits ``batch_bytes`` or is a single item."""
    count, size = benchmark.selectExpr(
        "count(*)", "sum(octet_length(concat_ws('', item_id, text)) + 8)"
    ).first()
    if count <= 1 or size <= batch_bytes:
        yield benchmark.toArrow()
        return
    num_buckets = math.ceil(1.25 * size / batch_bytes)
    for bucket in range(num_buckets):
        in_bucket = (
            F.pmod(F.xxhash64(F.lit(seed), "item_id", F.lit("|"), "text"), num_buckets)
            == bucket
        )
        yield from _batches(benchmark.filter(in_bucket), batch_bytes, seed + 1)


def _find_window_matches(docs: DataFrame, windows: _Windows) -> DataFrame:
    broadcast_windows = docs.sparkSession.sparkContext.broadcast(windows)
    return annotate(
        docs,
        f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}",
        lambda *shard_args: _search_shard(broadcast_windows.value, *shard_args),
        "item_ids",
        "hit_spans",
        block_bytes=SHARD_BYTES,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Find where ``window`` consecutive words of a benchmark item (``item_id``, ``text``) occur in each ``text``.

    Shorter items must match in full. Matching ignores ASCII case and punctuation. Adds ``n_words``,
    ``n_hit`` (words covered by any match), ``item_ids`` (as sorted strings), ``hit_spans`` (merged runs
    of matched words, in code points) and ``contaminated`` (at least ``min_hit_percent`` of the words match).

    Returns one row per input row, including duplicates, regardless of its other columns. Existing columns
    with an output name are overwritten. Null and empty texts have no words, and long texts are not split
    for indexing. Items without words match nothing, duplicate ids are listed once, and items with a null
    id count towards hits but are omitted from ``item_ids``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    ).distinct()
    result = docs.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "hit_spans": F.array().cast(_SPANS_TYPE),
        }
    )
    for batch_index, batch in enumerate(_batches(items, batch_bytes)):
        result = _find_window_matches(
            store(result) if batch_index else result, _Windows.of(batch, window)
        )
    n_hit = F.col("n_hit")
    return result.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    annotated = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(~F.col("contaminated")).select("row.*")


def remove_contaminated_spans(annotated: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` of :func:`find_contamination` from ``text``, keeping the rest of each document."""
    return annotated.withColumn(
        "text", remove_spans(F.make_valid_utf8("text"), F.col("hit_spans"))
    )
