"""Detect near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each remaining vector is assigned to its nearest cell and probes
only those next-nearest cells with a higher id, so each pair is compared at most once and links can be counted
locally. Hot cells are split into blocks. Tasks emit counts and spanning forests, never pairs.

The probe count is calibrated on real pairs: a sample of vectors is compared with all others, and the
traversal is extended until it reaches their neighbours. Sparse and dense regions are calibrated separately.

By the triangle inequality, vectors within half the threshold angle of a common centre are all linked to each
other. A large group of near-duplicates therefore forms a clique, whose links are counted without comparisons.
Centres of the largest groups come from a global sample, and the others from a sample of each hot cell.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.llm.arrays import to_list_array, lengths_to_offsets
from quayside.llm.components import connected_components
from quayside.llm.groups import map_arrays, map_groups
from quayside.llm.multi_index import MultiIndex, fold_to_dimension, normalise_rows
from quayside.operators.joins import broadcast_if_small, lookup_join
from quayside.operators.sampling import sample_by_hash

# Number of sampled vectors searched for near-duplicate groups, and the minimum sampled group size for a clique.
CLIQUE_SAMPLE, CLIQUE_WITNESSES = 2048, 4
# Approximate sample size per cell when the clique search is repeated on the remaining hot cells.
CELL_SAMPLE = 128
# Approximate number of vectors per region that are compared with all others to find their neighbours' cells.
REGION_SAMPLE = 1024

_CELL = ["space", "cell"]
_NO_CLIQUE = 0
_ROUNDING_MARGIN = 1e-9
_VISITS_AT_ONCE = 1 << 21
# Ranks within this factor share a bucket, represented by its highest rank, to keep the histogram small.
_RANK_STEP = 1.02


@dataclass(frozen=True)
class CosineSearch:
    """Settings for linking vectors with a cosine similarity of at least ``min_cosine``.

    The codebooks are fitted on at most ``sample_rows`` vectors, and sized so that the largest label has
    about ``cell_rows`` vectors per cell. ``recall`` is the target recall, both for the real pairs in each
    region and for pairs exactly at the threshold. Each block holds about ``block_rows`` vectors.
    """

    min_cosine: float = 0.93
    recall: float = 0.99
    sample_rows: int = 20_000
    cell_rows: int = 128
    block_rows: int = 256

    @property
    def clique_cosine(self) -> float:
        """The cosine of half the threshold angle."""
        return math.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_MARGIN


@dataclass(frozen=True)
class _Vectors:
    """Unit vectors of the same dimension, with their spaces and their row indices in a batch."""

    rows: np.ndarray
    units: np.ndarray
    spaces: np.ndarray

    def near(self, other: "_Vectors", min_cosine: float) -> np.ndarray:
        if self.units.shape[1] != other.units.shape[1]:
            return np.zeros((len(self.rows), len(other.rows)), bool)
        space_codes = np.unique(
            np.append(self.spaces, other.spaces), return_inverse=True
        )[1]
        self_codes, other_codes = np.split(space_codes, [len(self.rows)])
        return (self.units @ other.units.T >= min_cosine) & (
            self_codes[:, None] == other_codes
        )


def _to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    return normalise_rows(
        vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def _group_by_dimension(batch: pa.RecordBatch) -> Iterator[_Vectors]:
    dims = batch["vector"].value_lengths().to_numpy()
    spaces = np.array(batch["space"].to_pylist())
    for dim in np.unique(dims):
        rows = np.flatnonzero(dims == dim)
        yield _Vectors(rows, _to_unit_vectors(batch["vector"].take(rows)), spaces[rows])


def _table_to_vectors(table: pa.Table) -> list[_Vectors]:
    return [
        vectors
        for batch in table.combine_chunks().to_batches()
        for vectors in _group_by_dimension(batch)
    ]


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``(id, space, vector)`` per id. Only vectors in the same ``space`` are compared."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    df = embeddings.select(
        F.col("vec_id").cast("long").alias("id"), "label", "embedding"
    ).dropna()
    df = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    space = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string")).alias(
        "space"
    )
    df = df.select("id", space, F.col("embedding").alias("vector"))
    return (
        df.groupBy("id")
        .agg(F.min(F.struct("space", "vector")).alias("chosen"))
        .select("id", "chosen.*")
    )


def _fit_index(
    distinct: DataFrame, sample: pa.Table, search: CosineSearch
) -> MultiIndex:
    largest = (
        distinct.groupBy("space", F.size("vector").alias("width"))
        .count()
        .agg(F.max(F.struct("count", "width")))
    )
    row_count, dim = largest.first()[0] or (0, 2)
    dim += dim % 2
    folded = [
        fold_to_dimension(vectors.units, dim) for vectors in _table_to_vectors(sample)
    ]
    num_codewords = max(
        2,
        min(
            math.ceil(math.sqrt(row_count / search.cell_rows)), search.sample_rows // 8
        ),
    )
    return MultiIndex.fit(
        np.vstack(folded or [np.eye(dim)]),
        num_codewords,
        search.min_cosine,
        search.recall,
    )


def _clique_centres(sample: pa.Table, min_cosine: float) -> Iterator[_Vectors]:
    """Yield the centroids of the sample's densest neighbourhoods, with 1-based clique ids in ``rows``."""
    for vectors in _table_to_vectors(sample[:CLIQUE_SAMPLE]):
        adjacency = vectors.near(vectors, min_cosine)
        unassigned = np.ones(len(adjacency), bool)
        seeds = []
        for row in np.argsort(-adjacency.sum(axis=1), kind="stable"):
            if (
                unassigned[row]
                and np.count_nonzero(adjacency[row] & unassigned) >= CLIQUE_WITNESSES
            ):
                seeds.append(row)
                unassigned &= ~adjacency[row]
        if seeds:
            yield _Vectors(
                vectors.rows[seeds] + 1,
                normalise_rows(adjacency[seeds] @ vectors.units),
                vectors.spaces[seeds],
            )


def _get_higher_probe_cells(
    index: MultiIndex, unit_vectors: np.ndarray
) -> pa.ListArray:
    cells = index.nearest_cells(unit_vectors)
    probe_mask = cells >= cells[:, :1]
    return to_list_array(lengths_to_offsets(probe_mask.sum(axis=1)), cells[probe_mask])


def _assign_cells_and_cliques(
    distinct: DataFrame, sample: pa.Table, index: MultiIndex, search: CosineSearch
) -> DataFrame:
    """Add each vector's ``clique`` and the minimum list of ``cells`` to probe, starting with its assigned cell."""
    all_centres = list(_clique_centres(sample, search.min_cosine))

    def assign_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for vectors in _group_by_dimension(batch):
                cliques = np.full(len(vectors.rows), _NO_CLIQUE)
                for centres in all_centres:
                    in_clique = vectors.near(centres, search.clique_cosine)
                    cliques = np.where(
                        in_clique.any(axis=1),
                        centres.rows[in_clique.argmax(axis=1)],
                        cliques,
                    )
                yield [
                    *batch.take(vectors.rows).columns,
                    cliques,
                    _get_higher_probe_cells(index, vectors.units),
                ]

    df = distinct.select("id", "space", "vector", "copies")
    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return store(
        map_arrays(df, f"{schema_ddl}, clique long, cells array<long>", assign_vectors)
    )


def _find_hot_cell_centres(
    members: DataFrame, hot_cells: DataFrame, min_cosine: float
) -> DataFrame:
    """Sample each hot cell and return the ``centre`` of each near-duplicate group with a new ``clique`` id."""

    def find_centres(shard: pa.RecordBatch, offsets: np.ndarray) -> list:
        counts = np.zeros(len(offsets) - 1, np.int64)
        centres = []
        for cell, (start, stop) in enumerate(itertools.pairwise(offsets)):
            for cell_centres in _clique_centres(
                pa.table(shard[start:stop]), min_cosine
            ):
                counts[cell] += len(cell_centres.units)
                centres += cell_centres.units.tolist()
        return [
            *shard.select(_CELL).take(np.repeat(offsets[:-1], counts)).columns,
            centres,
        ]

    sampled = lookup_join(members, hot_cells, _CELL, "inner").filter(
        F.pmod(F.xxhash64("id"), F.col("count")) < CELL_SAMPLE
    )
    result = map_groups(
        sampled, _CELL, "space string, cell long, centre array<double>", find_centres
    )
    return store(
        result.withColumn("clique", F.monotonically_increasing_id() + CLIQUE_SAMPLE + 1)
    )


def _with_cell_cliques(assigned: DataFrame, search: CosineSearch) -> DataFrame:
    """Assign cliques to groups that make a cell hot but are too rare to be detected in the global sample.

    Each vector uses its highest cell with a centre in range, so groups on a cell boundary are not split.
    """

    def filter_near_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            for vectors in _group_by_dimension(batch):
                cosines = (
                    vectors.units * _to_unit_vectors(batch["centre"].take(vectors.rows))
                ).sum(axis=1)
                yield batch.select(["id", "cell", "clique"]).take(
                    vectors.rows[cosines >= search.clique_cosine]
                ).columns

    unclustered = assigned.filter(F.col("clique") == _NO_CLIQUE)
    members = unclustered.selectExpr("id", "space", "vector", "cells[0] AS cell")
    hot_cells = store(
        members.groupBy(*_CELL).count().filter(F.col("count") > 2 * search.block_rows)
    )
    if (
        hot_cells.isEmpty()
        or (
            centres := _find_hot_cell_centres(members, hot_cells, search.min_cosine)
        ).isEmpty()
    ):
        return assigned
    probes = lookup_join(
        unclustered.selectExpr("id", "space", "vector", "explode(cells) AS cell"),
        centres,
        _CELL,
        "inner",
    )
    candidates = map_arrays(
        probes, "id long, cell long, clique long", filter_near_centre
    )
    selected = store(
        candidates.groupBy("id").agg(
            F.max(F.struct("cell", "clique"))["clique"].alias("taken")
        )
    )
    joined = assigned.join(broadcast_if_small(selected), "id", "left")
    return store(
        joined.withColumn("clique", F.coalesce("taken", "clique")).drop("taken")
    )


def _with_regions(assigned: DataFrame, cell_rows: int) -> DataFrame:
    """Add each vector's assigned ``cell``, its ``region``, and that region's vector count as ``region_rows``.

    A region groups cells of the same size to within a factor of two. Clique members get negative region ids.
    """
    keys = [*_CELL, "loose"]
    df = assigned.withColumns(
        {"cell": F.col("cells")[0], "loose": F.col("clique") == _NO_CLIQUE}
    )
    size_bucket = F.ceil(F.log2(F.ceil(F.col("count") / cell_rows))) + 1
    cells = store(
        df.groupBy(*keys)
        .count()
        .withColumn("region", F.expr("if(loose, 1, -1)") * size_bucket)
    )
    region_sizes = cells.groupBy("region").agg(F.sum("count").alias("region_rows"))
    return lookup_join(df, cells.drop("count"), keys, "inner").join(
        F.broadcast(region_sizes), "region"
    )


def _count_neighbours_by_cell(
    assigned: DataFrame, queries: Broadcast, search: CosineSearch
) -> DataFrame:
    """Compare the queries with all vectors, and count the ``pairs`` each ``query`` must find in each ``cell``.

    Each pair is attributed to the vector in the lower cell. Pairs within a clique need no search and are skipped.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        columns = ("id", "cell", "clique")
        blocks = queries.value.to_batches(search.block_rows)
        query_groups = [
            (block, query_vectors)
            for block in blocks
            for query_vectors in _group_by_dimension(block)
        ]
        for batch in batches:
            for vectors, (block, query_vectors) in itertools.product(
                _group_by_dimension(batch), query_groups
            ):
                same_space = np.isin(vectors.spaces, np.unique(query_vectors.spaces))
                candidates = _Vectors(
                    vectors.rows[same_space],
                    vectors.units[same_space],
                    vectors.spaces[same_space],
                )
                query_idx, candidate_idx = np.nonzero(
                    query_vectors.near(candidates, search.min_cosine)
                )
                query_ids, query_cells, query_cliques = (
                    block[name].to_numpy()[query_vectors.rows[query_idx]]
                    for name in columns
                )
                ids, cells, cliques = (
                    batch[name].to_numpy()[candidates.rows[candidate_idx]]
                    for name in columns
                )
                is_higher = np.where(
                    cells == query_cells, ids > query_ids, cells > query_cells
                )
                needs_search = is_higher & (
                    (cliques != query_cliques) | (cliques == _NO_CLIQUE)
                )
                pairs = pa.table(
                    {"query": query_ids[needs_search], "cell": cells[needs_search]}
                )
                pair_counts = pairs.group_by(
                    ["query", "cell"], use_threads=False
                ).aggregate([([], "count_all")])
                yield [
                    pair_counts[name].to_numpy()
                    for name in ("query", "cell", "count_all")
                ]

    df = assigned.selectExpr("id", "space", "vector", "clique", "cells[0] AS cell")
    partial_counts = map_arrays(df, "query long, cell long, pairs long", count_pairs)
    return partial_counts.groupBy("query", "cell").agg(F.sum("pairs").alias("pairs"))


def _estimate_probe_counts(
    assigned: DataFrame, sample: pa.Table, index: MultiIndex, search: CosineSearch
) -> dict[int, int]:
    """Estimate, per region, how many cells the sampled vectors must probe to reach the target ``recall``.

    The target must hold both over all pairs and on average per vector, so large groups cannot mask isolated pairs.
    """
    queries = assigned.sparkSession.sparkContext.broadcast(
        sample.sort_by("space").combine_chunks()
    )

    def rank_cells(shard: pa.RecordBatch, offsets: np.ndarray) -> list:
        ids, cells, pair_counts = (column.to_numpy() for column in shard.columns)
        regions, ranks, totals = np.zeros((3, len(shard)), np.int64)
        for rows in itertools.starmap(slice, itertools.pairwise(offsets)):
            query = queries.value.slice(
                np.argmax(queries.value["id"].to_numpy() == ids[rows.start]), 1
            )
            regions[rows], totals[rows] = (
                query["region"][0].as_py(),
                pair_counts[rows].sum(),
            )
            ranks[rows] = index.ranks(
                _to_unit_vectors(query["vector"].combine_chunks())[0], cells[rows]
            )
        return [regions, ranks, pair_counts, pair_counts / totals]

    schema_ddl = "region long, rank long, pairs long, share double"
    histogram = (
        map_groups(
            _count_neighbours_by_cell(assigned, queries, search),
            ["query"],
            schema_ddl,
            rank_cells,
        )
        .groupBy("region", F.floor(F.log(_RANK_STEP, "rank")))
        .agg(
            F.max("rank").alias("rank"),
            F.sum("pairs").alias("pairs"),
            F.sum("share").alias("share"),
        )
        .toArrow()
        .sort_by("rank")
    )
    queries.unpersist()
    regions, ranks, *weights = (
        histogram[name].to_numpy() for name in ("region", "rank", "pairs", "share")
    )
    probe_counts = {}
    for region in np.unique(regions).tolist():
        cumulative = np.cumsum(np.column_stack(weights)[regions == region], axis=0)
        probe_counts[region] = int(
            ranks[regions == region][
                (cumulative >= search.recall * cumulative[-1]).all(axis=1).argmax()
            ]
        )
    return probe_counts


def _with_calibrated_probes(
    assigned: DataFrame, index: MultiIndex, search: CosineSearch
) -> DataFrame:
    """Extend ``cells`` in regions that need more probes than the index default to reach their true neighbours."""
    df = _with_regions(assigned, search.cell_rows)
    # Including the region in the hash makes this sample independent of the one used to fit the codebooks.
    sampled = df.filter(
        F.pmod(F.xxhash64("id", "region"), F.col("region_rows")) < REGION_SAMPLE
    )
    sample = sampled.select(
        "id", "space", "vector", "clique", "cell", "region"
    ).toArrow()
    probe_counts = _estimate_probe_counts(assigned, sample, index, search)
    overrides = {
        region: replace(index, probes=probes)
        for region, probes in probe_counts.items()
        if probes > index.probes
    }
    if not overrides:
        return assigned

    def extend_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            regions = batch["region"].to_numpy()
            for region in np.unique(regions):
                region_index = overrides.get(region, index)
                members = batch.filter(regions == region).drop_columns("region")
                for chunk in pa.table(members).to_batches(
                    math.ceil(_VISITS_AT_ONCE / region_index.probes)
                ):
                    for vectors in _group_by_dimension(chunk):
                        yield [
                            *chunk.take(vectors.rows).columns,
                            _get_higher_probe_cells(region_index, vectors.units),
                        ]

    schema_ddl = ", ".join(
        f"{name} {dtype}" for name, dtype in assigned.drop("cells").dtypes
    )
    df = df.select(*assigned.drop("cells").columns, "region")
    return store(map_arrays(df, f"{schema_ddl}, cells array<long>", extend_probes))


def _assign_block_pairs(assigned: DataFrame, block_rows: int) -> DataFrame:
    """Assign vectors to block pairs, each comparing a ``host`` block of a cell's own vectors with a ``guest`` block.

    A regular cell is a single block pair. A hot cell is grouped by ``resident`` and ``clique``, and each group is
    split into blocks, numbered so that the cell's own vectors precede those probing it. Probe blocks are never
    paired with each other, nor are blocks of the same clique.
    """
    df = assigned.select("*", F.posexplode("cells").alias("rank", "cell")).withColumn(
        "resident", F.col("rank") == 0
    )
    group_counts = df.groupBy(*_CELL, "resident", "clique").count()
    group_struct = F.struct(
        "resident", "clique", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    numbered_groups = F.transform(
        F.sort_array(F.collect_list(group_struct), asc=False),
        lambda group, position: group.withField(
            "first", F.shiftleft(position.cast("long"), 32)
        ),
    )
    cells = group_counts.groupBy(*_CELL).agg(
        numbered_groups.alias("kinds"), F.sum("count").alias("count")
    )
    df = lookup_join(
        df, store(cells.filter(F.col("count") > 2 * block_rows).drop("count")), _CELL
    )

    def is_own_group(group: Column) -> Column:
        return (group["resident"] == F.col("resident")) & (
            group["clique"] == F.col("clique")
        )

    def should_compare(group: Column) -> Column:
        no_shared_clique = (group["clique"] != F.col("clique")) | (
            F.col("clique") == _NO_CLIQUE
        )
        return no_shared_clique & (group["resident"] | F.col("resident"))

    def get_block_ids(group: Column) -> Column:
        return F.sequence(group["first"], group["first"] + group["blocks"] - 1)

    own_group = F.filter("kinds", is_own_group)[0]
    own_block = own_group["first"] + F.pmod(F.xxhash64("id"), own_group["blocks"])
    other_blocks = F.coalesce(
        F.flatten(F.transform(F.filter("kinds", should_compare), get_block_ids)),
        F.array(F.lit(0)),
    )
    return df.select(
        "*",
        F.coalesce(own_block, F.lit(0)).alias("own"),
        F.explode(other_blocks).alias("other"),
    ).selectExpr(
        *("space", "cell", "id", "copies", "clique", "vector"),
        "least(own, other) AS host",
        "greatest(own, other) AS guest",
        "resident AND own <= other AS is_host",
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each column's connected component. Row ``i`` is the same vector as column ``i``."""
    roots = np.arange(adjacency.shape[1])
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        reached = np.arange(adjacency.shape[1]) == unvisited.argmax()
        while (
            frontier := unvisited
            & (reached[: len(adjacency)] | adjacency[:, reached].any(axis=1))
        ).any():
            reached |= adjacency[frontier].any(axis=0)
            reached[: len(adjacency)] |= frontier
            unvisited &= ~frontier
        roots[reached] = reached.argmax()
    return roots


def _verified_links(block_pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Compare the vectors in each block pair, and return the link count and component root of each linked vector."""

    def verify_pairs(shard: pa.RecordBatch, offsets: np.ndarray) -> list:
        columns = "id", "copies", "clique", "host", "guest", "is_host"
        ids, copies, cliques, hosts, guests, is_host = (
            shard[name].to_numpy(zero_copy_only=False) for name in columns
        )
        link_counts = np.zeros(len(shard), np.int64)
        roots = ids.copy()
        for start, stop in zip(offsets, offsets[1:]):
            rows = start + np.lexsort([ids[start:stop], ~is_host[start:stop]])
            host_slice = slice(np.count_nonzero(is_host[rows]))
            vectors = _to_unit_vectors(shard["vector"].take(rows))
            no_shared_clique = (cliques[rows[host_slice], None] != cliques[rows]) | (
                cliques[rows] == _NO_CLIQUE
            )
            adjacency = (
                vectors[host_slice] @ vectors.T >= min_cosine
            ) & no_shared_clique
            adjacency[:, host_slice] = np.triu(adjacency[:, host_slice], 1) & (
                hosts[start] == guests[start]
            )
            link_counts[rows] = copies[rows[host_slice]] @ adjacency
            link_counts[rows[host_slice]] += adjacency @ copies[rows]
            roots[rows] = ids[rows[_find_component_roots(adjacency)]]
        return [values[link_counts > 0] for values in (ids, link_counts, roots)]

    return map_groups(
        block_pairs,
        ["space", "cell", "host", "guest"],
        "id long, links long, root long",
        verify_pairs,
    )


def _clique_links(assigned: DataFrame) -> DataFrame:
    members = assigned.filter(F.col("clique") != _NO_CLIQUE)
    cliques = store(
        members.groupBy("clique").agg(
            F.sum("copies").alias("size"), F.min("id").alias("root")
        )
    )
    return lookup_join(members, cliques, ["clique"], "inner").selectExpr(
        "id", "size - copies AS links", "root"
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearch = CosineSearch()
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label and dimension by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the connected component) and ``kept``.
    Similarity is computed in double precision. Pairs below the threshold are never linked. Identical vectors
    always are, as are candidate pairs exactly at the threshold.

    Returns one row per input row; other columns are ignored. A row has no links if its label is null, or its
    vector is null, empty, zero or contains a null or non-finite value. A row with a null id also has no component,
    and is kept. Rows that share an id are treated as one item, represented by their smallest valid label and vector.
    """
    digest = F.unhex(
        F.sha2(F.concat_ws(",", "space", F.col("vector").cast("array<string>")), 256)
    )
    valid = store(_select_valid_vectors(embeddings).withColumn("digest", digest))
    representative = F.min(F.struct("id", "space", "vector")).alias("first")
    copies = F.count("*").alias("copies")
    distinct = store(
        valid.groupBy("digest")
        .agg(representative, copies)
        .select("digest", "copies", "first.*")
    )

    sample = (
        sample_by_hash(distinct, "id", search.sample_rows)
        .select("space", "vector")
        .toArrow()
    )
    index = _fit_index(distinct, sample, search)
    assigned = _with_calibrated_probes(
        _with_cell_cliques(
            _assign_cells_and_cliques(distinct, sample, index, search), search
        ),
        index,
        search,
    )
    links = store(
        _verified_links(
            _assign_block_pairs(assigned, search.block_rows), search.min_cosine
        ).union(_clique_links(assigned))
    )
    components = connected_components(
        links.selectExpr("id AS left", "root AS right")
    ).toDF("id", "component")

    totals = (
        distinct.selectExpr("id", "digest", "copies - 1 AS links")
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("links").alias("n_links"),
            F.min("component").alias("component"),
        )
    )
    linked = totals.filter("n_links > 0").selectExpr(
        "digest", "n_links", "coalesce(component, id) AS component_id"
    )
    results = lookup_join(
        valid.selectExpr("id AS vec_id", "digest"), store(linked), ["digest"], "inner"
    ).drop("digest")

    df = embeddings.select(F.col("vec_id").cast("long")).join(
        broadcast_if_small(store(results)), "vec_id", "left"
    )
    df = df.fillna({"n_links": 0}).withColumn(
        "component_id", F.coalesce("component_id", "vec_id")
    )
    return df.withColumn("kept", F.expr("component_id <=> vec_id"))


def estimate_link_recall(
    embeddings: DataFrame,
    results: DataFrame,
    search: CosineSearch = CosineSearch(),
    every: int = 100,
) -> float:
    """Estimate the link recall of ``results``, using the ids divisible by ``every`` as queries.

    The queries are compared with all rows by brute force, about ``block_rows`` queries per pass.
    """
    valid = store(_select_valid_vectors(embeddings))
    queries = valid.filter(F.col("id") % every == 0)
    query_count = queries.count()

    def count_neighbours(block: list[_Vectors]) -> int:
        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
            for vectors in (
                vectors for batch in batches for vectors in _group_by_dimension(batch)
            ):
                yield [
                    [
                        sum(
                            np.count_nonzero(
                                query_vectors.near(vectors, search.min_cosine)
                            )
                            for query_vectors in block
                        )
                    ]
                ]

        return (
            map_arrays(valid, "pairs long", count_pairs).agg(F.sum("pairs")).first()[0]
        )

    num_passes = math.ceil(query_count / search.block_rows)
    blocks = (
        queries.filter(F.pmod(F.xxhash64("id"), num_passes) == bucket).toArrow()
        for bucket in range(num_passes)
    )
    true_links = (
        sum(count_neighbours(_table_to_vectors(block)) for block in blocks)
        - query_count
    )
    found_links = (
        results.filter(F.col("vec_id") % every == 0)
        .distinct()
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return found_links / true_links if true_links else 1.0
