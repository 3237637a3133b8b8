"""Near-duplicate document detection with MinHash LSH.

1. Sketch every text in one pass. Deduplicate identical shingle sets, keeping the smallest id.
2. Compare the full signatures of documents that share an LSH band.
3. Group the matches into candidate clusters. Only candidate texts are shuffled, and every edge is verified
   against the full shingle sets.
4. Compute connected components of the verified edges with the large-star/small-star algorithm.

Steps 2 and 3 emit spanning forests, never all pairs, and split groups of any size (see ``linking``).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64
from quayside.llm.components import connected_components
from quayside.llm.linking import Test, link_within_groups
from quayside.llm.shingles import OverlapIndex, ShingleSets
from quayside.llm.texts import TextBlock, annotate, valid_text
from quayside.operators.joins import broadcast_if_small, lookup_join


@dataclass(frozen=True)
class MinHash:
    """Match texts whose shingles of ``shingle_words`` words have a Jaccard similarity of at least ``min_percent``.

    With the defaults, the probability that a pair shares no band is 1 in 17,000 at exactly 80 percent
    similarity, and 1 in 4 million at 85 percent.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 6

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def sketch(self, block: TextBlock) -> list:
        """Return each text's shingle count, set digest, signature (one byte per min-hash) and band keys."""
        shingles = ShingleSets.of(block, self.shingle_words)
        min_hashes = mix64(
            shingles.signatures(self.hashes)
            + np.arange(self.hashes, dtype=np.uint64) * GOLDEN_GAMMA
        )
        band_keys = min_hashes.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)
        return [
            shingles.sizes,
            [
                xxhash.xxh3_128_digest(values)
                for values in np.split(shingles.values, shingles.offsets[1:-1])
            ],
            [signature.tobytes() for signature in min_hashes.astype(np.uint8)],
            to_list_array(np.arange(len(block) + 1) * self.bands, band_keys),
        ]

    def signatures_agree(self, signatures: pa.Array) -> Callable[[int, int], Test]:
        """Accept pairs whose match count is at most five standard deviations below that expected at the threshold."""
        threshold = self.min_percent / 100
        min_matches = self.hashes * threshold - 5 * math.sqrt(
            self.hashes * threshold * (1 - threshold)
        )
        matrix = TextBlock(signatures).data.reshape(-1, self.hashes)

        def make_predicate(start: int, _: int) -> Test:
            return (
                lambda row, candidates: (
                    matrix[start + candidates] == matrix[start + row]
                ).sum(axis=1)
                >= min_matches
            )

        return make_predicate

    def sets_agree(self, texts: pa.Array) -> Callable[[int, int], Test]:
        shingles = ShingleSets.of(TextBlock(texts), self.shingle_words)

        def make_predicate(start: int, stop: int) -> Test:
            block = shingles.between(start, stop)
            overlap_index = OverlapIndex(block)
            sizes = block.sizes

            def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
                intersections = overlap_index.intersections(row, candidates)
                return 100 * intersections >= self.min_percent * (
                    sizes[row] + sizes[candidates] - intersections
                )

            return is_similar

        return make_predicate


def _compute_sketches(docs: DataFrame, settings: MinHash) -> DataFrame:
    schema = "n_shingles long, digest binary, signature binary, band_keys array<long>"
    texts_df = docs.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    return store(annotate(texts_df, schema, settings.sketch).drop("text"))


def _resolve_duplicate_ids(sketches_df: DataFrame) -> DataFrame:
    """Return each duplicated id, with the hash of its text with the most shingles as ``chosen``."""
    chosen_hash = F.max(F.struct("n_shingles", "text_hash"))["text_hash"].alias(
        "chosen"
    )
    counts_df = (
        sketches_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias("rows"), chosen_hash)
    )
    return store(counts_df.filter("rows > 1").drop("rows"))


def _deduplicate_shingle_sets(
    sketches_df: DataFrame, duplicate_ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sketch with the smallest ``id`` for each shingle set, and edges from its duplicates to that id."""
    resolved_df = sketches_df.join(
        broadcast_if_small(duplicate_ids_df), "doc_id", "left"
    ).filter("chosen IS NULL OR chosen = text_hash")
    valid_df = resolved_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    canonical = F.min(
        F.struct(F.col("doc_id").alias("id"), "text_hash", "signature", "band_keys")
    ).alias("first")
    grouped_df = valid_df.groupBy("digest").agg(canonical, F.count("*").alias("rows"))
    distinct_df = store(grouped_df.select("digest", "rows", "first.*"))
    duplicated_df = distinct_df.filter("rows > 1").select("digest", "id")
    return distinct_df, lookup_join(
        valid_df.select("digest", "doc_id"), duplicated_df, ["digest"], "inner"
    ).select("doc_id", "id")


def _find_candidate_clusters(distinct_df: DataFrame, settings: MinHash) -> DataFrame:
    """Bucket the distinct sketches by LSH band, and return ``(group, id)`` for those with a signature match."""
    bands_df = distinct_df.select(F.explode("band_keys").alias("group"), "id")
    shared_buckets_df = store(
        bands_df.groupBy("group").count().filter("count > 1").select("group")
    )
    collisions_df = lookup_join(bands_df, shared_buckets_df, ["group"], "left_semi")
    members_df = collisions_df.join(
        distinct_df.select("id", F.col("signature").alias("payload")).hint("merge"),
        "id",
    )
    clusters_df = connected_components(
        link_within_groups(members_df, settings.signatures_agree)
    )
    return clusters_df.selectExpr(
        "component AS group", "explode(array(node, component)) AS id"
    ).distinct()


def _find_components(
    docs: DataFrame,
    sketches_df: DataFrame,
    duplicate_ids_df: DataFrame,
    settings: MinHash,
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for documents that have a near-duplicate with a smaller id."""
    distinct_df, exact_edges_df = _deduplicate_shingle_sets(
        sketches_df, duplicate_ids_df
    )
    candidates_df = _find_candidate_clusters(distinct_df, settings).join(
        distinct_df.select("id", "text_hash").hint("merge"), "id"
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64("text").alias("text_hash"),
        "text",
    )
    candidate_texts_df = texts_df.join(
        broadcast_if_small(store(candidates_df)), ["id", "text_hash"]
    )
    members_df = candidate_texts_df.select("group", "id", valid_text().alias("payload"))
    verified_edges_df = link_within_groups(
        members_df if duplicate_ids_df.isEmpty() else members_df.distinct(),
        settings.sets_agree,
    )
    return connected_components(verified_edges_df.union(exact_edges_df)).toDF(
        "doc_id", "component_id"
    )


def near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected component) and ``kept``.

    Produces one row per input row; columns other than the integer ``doc_id`` and ``text`` are ignored. Null
    texts and texts without words never match, and long texts are not truncated. The threshold is inclusive.
    A row with a null id never matches, has no component and is kept. Rows that share an id are treated as
    one document, represented by the text with the most shingles.
    """
    sketches_df = _compute_sketches(docs, settings)
    components_df = _find_components(
        docs, sketches_df, _resolve_duplicate_ids(sketches_df), settings
    )
    joined_df = sketches_df.select("doc_id", "n_shingles").join(
        broadcast_if_small(components_df), "doc_id", "left"
    )
    return joined_df.withColumns(
        {
            "component_id": F.coalesce("component_id", "doc_id"),
            "kept": F.isnull("component_id"),
        }
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the input rows that :func:`near_duplicates` marks as kept, unchanged, with one row per non-null id."""
    sketches_df = _compute_sketches(docs, settings)
    duplicate_ids_df = _resolve_duplicate_ids(sketches_df)
    drop_ids_df = _find_components(
        docs, sketches_df, duplicate_ids_df, settings
    ).select("doc_id")
    retained_df = docs.select("doc_id", F.struct("*").alias("row")).join(
        broadcast_if_small(drop_ids_df), "doc_id", "left_anti"
    )
    if duplicate_ids_df.isEmpty():
        return retained_df.select("row.*")
    retained_df = retained_df.join(
        broadcast_if_small(duplicate_ids_df), "doc_id", "left"
    )
    # Spark applies this window's limit map-side, so each task shuffles only its first row per id.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row").cast("string"))
    )
    deduped_df = (
        retained_df.filter(F.col("chosen") == F.xxhash64("row.text"))
        .withColumn("place", row_number)
        .filter("place = 1")
    )
    return (
        retained_df.filter("chosen IS NULL")
        .select("row.*")
        .union(deduped_df.select("row.*"))
    )
