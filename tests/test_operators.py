"""Compare operators with brute-force results on the code paths used for large and skewed data."""

import fnmatch
import itertools
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.operators import joins, ordering
from quayside.operators.chains import find_chain_roots
from quayside.operators.filters import deduplicate_within_batches
from quayside.operators.name_matching import match_patterns, match_prefixes
from quayside.operators.ordering import number_rows, with_preceding
from quayside.operators.per_row import apply_values, iter_batch_rows
from quayside.operators.sampling import sample_by_hash
from quayside.operators.skew import split_skewed_groups
from quayside.sources.datasets import create_literal_df
from tests.support.checks import assert_rows_equal, get_executed_plan

pytestmark = pytest.mark.usefixtures("many_slices")


@pytest.fixture(params=["small", "large"])
def side_size(request, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    return request.param


def make_skewed_rows():
    rng = random.Random(1)
    return [
        (rng.choice(["hot"] * 9 + ["a", "z", None]), place)
        for place in rng.sample(range(1000), 300)
    ]


def test_rows_are_numbered_across_partitions(spark, side_size):
    rows = make_skewed_rows()
    numbered_df = number_rows(
        create_literal_df(spark, rows, "key string, place int"),
        ["key"],
        [F.desc("place")],
    )
    expected = [
        (key, place, sum(k == key and p >= place for k, p in rows))
        for key, place in rows
    ]
    assert_rows_equal(numbered_df.select("key", "place", "_row_no"), expected)


def test_many_duplicate_rows_span_multiple_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    duplicates_df = spark.range(0, 4000, 1, 8).select(
        F.lit("hot").alias("key"), (F.col("id") * 0).alias("same")
    )
    spans = (
        number_rows(duplicates_df, ["key"], ["same"])
        .select("_span.*")
        .distinct()
        .collect()
    )
    assert max(span.last - span.first + 1 for span in spans) <= 2000


@pytest.mark.parametrize("single_task_rows", [0, 100])
def test_limit_rows_returns_top_n(spark, monkeypatch, single_task_rows):
    monkeypatch.setattr(ordering, "SINGLE_TASK_ROWS", single_task_rows)
    assert_rows_equal(
        ordering.limit_rows(spark.range(200), [F.desc("id")], 70),
        [(i,) for i in range(130, 200)],
    )


def test_running_aggregates_carry_across_partitions(spark):
    rows = make_skewed_rows()
    aggregates = {"total": (F.sum, "place"), "previous": (F.max, "place")}
    result_df = with_preceding(
        create_literal_df(spark, rows, "key string, place int"),
        ["key"],
        ["place"],
        aggregates,
    )
    preceding = [[p for k, p in rows if k == key and p < place] for key, place in rows]
    assert_rows_equal(
        result_df,
        [
            (*row, sum(values) if values else None, max(values, default=None))
            for row, values in zip(rows, preceding)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, side_size, how):
    df = create_literal_df(spark, make_skewed_rows(), "key string, place int")
    lookup_df = create_literal_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, df.join(lookup_df, "key", how).collect())
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (side_size == "large")


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(0, 800, 1, 8).select((F.col("id") * 0).alias("key"))
    joined_df = joins.salted_join(df, spark.range(5).toDF("key"), ["key"], "inner")
    assert joined_df.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("hot_key", [-1, None])
def test_skewed_group_stays_distributed_and_other_groups_are_colocated(spark, hot_key):
    key = F.when(F.col("id") % 5 == 0, hot_key).otherwise(F.col("id") % 1000)
    df = spark.range(0, 50_000, 1, 8).select("id", key.alias("key"))
    regular_df, skewed_df = split_skewed_groups(df, ["key"])
    assert_rows_equal(regular_df.union(skewed_df), df.collect())

    def count_partitions_by_key(subset_df):
        key_partitions_df = subset_df.select("key", F.spark_partition_id()).distinct()
        return dict(key_partitions_df.groupBy("key").count().collect())

    regular_counts = count_partitions_by_key(regular_df)
    skewed_counts = count_partitions_by_key(skewed_df)
    assert (
        skewed_counts[hot_key] == 8 and not regular_counts.keys() & skewed_counts.keys()
    )
    assert set(regular_counts.values()) == {1} and len(regular_counts) > 700


def test_wide_rows_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert not joins.fits_broadcast(spark.range(2).select(F.repeat(F.lit("x"), 600)))


def test_pattern_and_prefix_matching_agree_with_brute_force(spark, side_size):
    def generate_strings(alphabet, max_length):
        return [
            "".join(chars)
            for length in range(max_length + 1)
            for chars in itertools.product(alphabet, repeat=length)
        ]

    names = generate_strings("a.😀", 4)
    patterns = generate_strings("a.😀*?", 3) + ["*a.*", "*.a?", "?a*aa*", "a*aa*a"]
    files_df = create_literal_df(
        spark,
        [("here", name) for name in names] + [("elsewhere", "a")],
        "folder string, file_name string",
    )
    rules_df = create_literal_df(
        spark,
        [("here", rule, rule) for rule in patterns],
        "folder string, pattern string, prefix string",
    )
    pairs = list(itertools.product(names, patterns))
    assert_rows_equal(
        match_patterns(files_df, rules_df, "folder").select("file_name", "pattern"),
        [p for p in pairs if fnmatch.fnmatchcase(*p)],
    )
    assert_rows_equal(
        match_prefixes(files_df, rules_df, "folder").select("file_name", "prefix"),
        [p for p in pairs if str.startswith(*p)],
    )


def test_chains_are_classified_as_rooted_dangling_or_cyclic(spark, side_size):
    chain = [(0, None), *((node, node - 1) for node in range(1, 10))]
    other_edges = [
        (20, 99),
        (21, 20),
        (30, 31),
        (31, 30),
        (32, 30),
        *((node, 0) for node in range(100, 160)),
    ]
    expected = [(node, "rooted", 0, node) for node in range(10)] + [
        (node, "rooted", 0, 1) for node in range(100, 160)
    ]
    expected += [
        (20, "dangling", 20, 0),
        (21, "dangling", 20, 1),
        *((node, "cycle", None, None) for node in (30, 31, 32)),
    ]
    assert_rows_equal(
        find_chain_roots(
            create_literal_df(spark, chain + other_edges, "node int, parent int")
        ),
        expected,
    )


def test_removes_duplicates_within_batch(spark):
    df = create_literal_df(
        spark,
        [("a", 1), (None, 2), ("a", 1), (None, 2), ("b", 3)],
        "key string, value int",
    ).coalesce(1)
    assert_rows_equal(
        deduplicate_within_batches(df, ["key"]), [("a", 1), (None, 2), ("b", 3)]
    )


def test_wide_rows_are_computed_once_and_evenly_partitioned(spark):
    call_count = spark.sparkContext.accumulator(0)
    payload = apply_values(lambda _: call_count.add(1), "string", "id")
    df = spark.range(0, 2000, 1, 5).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 7) AS day", "string(-id) AS name"
    )
    numbered_df = number_rows(
        df.withColumn("payload", payload), ["day"], ["name"], wide=True
    )
    expected_df = df.selectExpr(
        "id", "row_number() OVER (PARTITION BY day ORDER BY name)"
    )
    assert_rows_equal(numbered_df.select("id", "_row_no"), expected_df.collect())
    assert call_count.value == 2000
    sizes = [
        row["count"]
        for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(sizes) == 4 and max(sizes) < 2 * min(sizes)


@pytest.mark.parametrize(
    ("row_bytes", "slice_counts"), [(1, [4]), (1000, range(18, 26))]
)
def test_partition_count_scales_with_row_size(
    spark, monkeypatch, row_bytes, slice_counts
):
    monkeypatch.setattr(ordering, "UNMEASURED_SLICE_ROWS", 100)
    monkeypatch.setattr(ordering, "SLICE_BYTES", 500_000)
    df = spark.range(0, 10_000, 1, 5).withColumn(
        "odd`name.x", F.repeat(F.lit("x"), row_bytes)
    )
    numbered_df = number_rows(df, [], ["id"], wide=True)
    assert_rows_equal(
        numbered_df.select("id", "_row_no"), [(i, i + 1) for i in range(10_000)]
    )
    sizes = [row["count"] for row in numbered_df.groupBy("_span").count().collect()]
    assert len(sizes) in slice_counts and max(sizes) < 2 * 10_000 / len(sizes)


@pytest.mark.parametrize("count", [0, 30, 20_000])
def test_hash_sample_is_prefiltered_before_global_limit(spark, count):
    df = spark.range(0, count, 1, 10)
    sample_df = sample_by_hash(df, "id", 50)
    assert sample_df.collect() == df.orderBy(F.xxhash64("id")).limit(50).collect()
    assert not count or "Filter" in get_executed_plan(sample_df)


def test_arrow_batch_is_converted_to_python_incrementally():
    lengths = [1000] * 5000 + [20_000] * 500 + [600_000, 0]
    batch = pa.record_batch({"text": ["x" * length for length in lengths]})
    tracemalloc.start()
    actual_lengths = [len(text) for (text,) in iter_batch_rows(batch, ["text"])]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual_lengths == lengths
    assert peak_bytes < batch.nbytes / 10


def test_udf_results_are_not_held_as_python_objects_for_entire_batch(spark):
    class TrackedResult(list):
        alive = 0

        def __init__(self, row_id):
            type(self).alive += 1
            self += [row_id, self.alive]

        def __del__(self):
            type(self).alive -= 1

    rows = (
        spark.range(0, 5000, 1, 1)
        .select("id", apply_values(TrackedResult, "array<long>", "id"))
        .collect()
    )
    assert [(row_id, result[0]) for row_id, result in rows] == [
        (row_id, row_id) for row_id in range(5000)
    ]
    assert max(result[1] for _, result in rows) < 500
