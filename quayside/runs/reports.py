"""Reports on run summaries. Exact duplicate rows count as a single run."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.functions.dates import date_array, parse_date, seconds_between
from quayside.functions.paths import file_name
from quayside.functions.text import empty_to_null, null_to_empty
from quayside.operators.joins import lookup_join
from quayside.operators.ordering import first_per_key, with_preceding
from quayside.operators.skew import split_skewed_groups
from quayside.runs.log import FAILED, SUCCESS

JOB_DATE = ["job_nm", "pos_dt"]
START = "job_start_datetime"
END = "job_end_datetime"

BASELINE_DATES = 5
ANOMALY_FACTOR = 3


def area() -> Column:
    return null_to_empty(F.lower("area_nm")).alias("area")


def succeeded() -> Column:
    return F.col("job_status") == SUCCESS


def failed() -> Column:
    return F.col("job_status") == FAILED


def duration_seconds() -> Column:
    return seconds_between(F.col(START), F.col(END)).cast("double")


def extracted_bytes() -> Column:
    """Return the total bytes extracted by a run, or 0 if it reports no file sizes."""
    return F.expr(
        "coalesce(aggregate(files_size, 0L, (total, size) -> total + coalesce(size, 0)), 0)"
    )


def file_count() -> Column:
    return F.expr(
        "coalesce(array_size(filter(extract_file_path, path -> path <> '')), 0)"
    )


def latest_run(*tie_breakers: str) -> Column:
    """Select the latest run, ordering by start and end descending, then ``tie_breakers`` ascending, nulls last.

    Returns a struct containing these columns. As a plain ``min`` aggregate, it supports partial
    aggregation and can be stored as streaming state.
    """
    sort_keys = []
    for name in (START, END):
        sort_keys += [
            f"{name} IS NULL AS no_{name}",
            f"TIMESTAMP_NTZ '1970-01-01' - {name} AS {name}_age",
        ]
    for name in tie_breakers:
        sort_keys += [f"{name} IS NULL AS no_{name}", name]
    return F.min(F.struct(*map(F.expr, sort_keys), START, END))


def _deduplicate_and_split_by_skew(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate runs and split them into non-skewed and skewed (job, date) groups.

    Non-skewed runs are partitioned by job and date and sorted by job, date and start time, so per-group
    operations need no further shuffle or sort. Skewed runs are distributed across all tasks.
    """
    non_skewed, skewed = split_skewed_groups(runs, JOB_DATE)
    dedup_keys = list(dict.fromkeys([*JOB_DATE, START, *runs.columns]))
    return first_per_key(non_skewed, dedup_keys, [START]), skewed.distinct()


def get_current_status(runs: DataFrame) -> DataFrame:
    """Return the latest run for each job and business date, with run and failure counts."""
    aggregations = [
        latest_run("job_status", "scheduler_id").alias("latest"),
        F.count("*").alias("run_count"),
        F.count_if(failed()).alias("failed_count"),
    ]
    # Aggregate before the union to avoid shuffling the non-skewed runs a second time.
    non_skewed, skewed = (
        df.groupBy(*JOB_DATE).agg(*aggregations)
        for df in _deduplicate_and_split_by_skew(runs)
    )
    latest_columns = [
        f"latest.{name}" for name in ("job_status", "scheduler_id", START, END)
    ]
    return non_skewed.unionByName(skewed).select(
        *JOB_DATE, *latest_columns, "run_count", "failed_count"
    )


def summarize_daily_health(runs: DataFrame) -> DataFrame:
    """Summarize runs, failures, extracted volume and the most frequent error per area and business date."""
    error_class = F.coalesce(
        empty_to_null(F.regexp_extract("job_message", r"\A(\w+):", 1)), F.lit("Unknown")
    )
    run_metrics = runs.distinct().select(
        area(),
        *JOB_DATE,
        F.when(failed(), error_class).alias("error"),
        F.when(succeeded(), file_count()).otherwise(0).alias("files"),
        F.when(succeeded(), extracted_bytes()).otherwise(0).alias("bytes"),
    )
    # Compute per-job rows (for the job count) and per-error-class rows (for totals and ranking) in one pass.
    grouping_sets = [["area", "pos_dt", "job_nm"], ["area", "pos_dt", "error"]]
    subtotals = run_metrics.groupingSets(grouping_sets, "area", *JOB_DATE, "error").agg(
        F.count("*").alias("runs"),
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
    )
    return subtotals.groupBy("area", "pos_dt").agg(
        F.expr("sum(runs) FILTER (WHERE job_nm IS NULL) AS run_count"),
        F.expr("count(job_nm) AS job_count"),
        F.expr("sum(if(error IS NULL, 0, runs)) AS failed_count"),
        F.expr("sum(files) FILTER (WHERE job_nm IS NULL) AS file_count"),
        F.expr("sum(bytes) FILTER (WHERE job_nm IS NULL) AS total_bytes"),
        F.expr(
            "min_by(error, if(error IS NULL, NULL, struct(-runs, error))) AS top_error"
        ),
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each streak of consecutive failures per job and business date, and the successful run that ended it.

    Uses gaps-and-islands grouping: a streak and its recovery run share the same count of preceding successes.
    """
    attempts = (
        runs.filter(F.col(START).isNotNull() & (succeeded() | failed()))
        .select(
            *JOB_DATE,
            F.col(START).alias("start"),
            succeeded().cast("bigint").alias("success"),
        )
        .distinct()
    )
    running_counts = with_preceding(
        attempts,
        JOB_DATE,
        ["start", "success"],
        {"successes_before": (F.sum, "success")},
    )
    failed_at = F.when(F.col("success") == 0, F.col("start"))
    streaks = running_counts.groupBy(
        *JOB_DATE, F.expr("coalesce(successes_before, 0) AS streak")
    ).agg(
        F.min(failed_at).alias("first_failed_at"),
        F.max(failed_at).alias("last_failed_at"),
        F.count(failed_at).alias("failed_runs"),
        F.max(F.when(F.col("success") == 1, F.col("start"))).alias("recovered_at"),
    )
    recovery_seconds = F.floor(
        seconds_between(F.col("first_failed_at"), F.col("recovered_at"))
    ).cast("bigint")
    return (
        streaks.filter("failed_runs > 0")
        .drop("streak")
        .withColumn("recovery_seconds", recovery_seconds)
    )


def _get_overlap_candidates(runs: DataFrame) -> DataFrame:
    """Return the intervals of deduplicated runs, excluding non-skewed (job, date) groups with no overlap.

    Checking adjacent runs is sufficient: if any two runs overlap, so do two that are adjacent by start time.
    """
    non_skewed, skewed = (
        df.select(*JOB_DATE, START, END) for df in _deduplicate_and_split_by_skew(runs)
    )
    job_date_window = Window.partitionBy(*JOB_DATE)
    overlapping = (
        non_skewed.withColumn(
            "starts_early",
            F.col(START) < F.lag(END).over(job_date_window.orderBy(START)),
        )
        .withColumn("has_overlap", F.bool_or("starts_early").over(job_date_window))
        .filter("has_overlap")
        .drop("starts_early", "has_overlap")
    )
    # Materialize because the sweep reads its input twice, once to choose its partition boundaries.
    return pin(overlapping.unionByName(skewed))


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find jobs with concurrent runs for the same business date.

    Uses a sweep line over start and end events to avoid a self-join. A run has no overlap if and
    only if it is the only active run just before its end and the preceding event is its own
    start.
    """
    events = F.inline(F.expr(f"""array(
            named_struct('at', {START}, 'starts', 1L, 'ends', 0L, 'since', CAST(NULL AS timestamp_ntz)),
            named_struct('at', {END}, 'starts', 0L, 'ends', 1L, 'since', {START}))"""))
    events_by_time = (
        _get_overlap_candidates(runs.filter(F.col(END) > F.col(START)))
        .select(*JOB_DATE, events)
        .groupBy(*JOB_DATE, "at")
        .agg(
            F.expr("sum(starts) AS starts"),
            F.expr("sum(starts - ends) AS change"),
            F.expr("max(since) AS since"),
        )
    )
    running_totals = with_preceding(
        events_by_time,
        JOB_DATE,
        ["at"],
        {"before": (F.sum, "change"), "previous_at": (F.max, "at")},
    )
    overlap_stats = (
        running_totals.withColumn("active", F.expr("coalesce(before, 0) + change"))
        .groupBy(*JOB_DATE)
        .agg(
            F.expr("sum(starts) AS run_count"),
            F.expr(
                "sum(starts) - count_if(before = 1 AND since = previous_at) AS overlapping_runs"
            ),
            F.expr("max(active) AS peak_runs"),
            F.expr("min(at) FILTER (WHERE active > 1) AS first_overlap_at"),
        )
    )
    return overlap_stats.filter("peak_runs > 1")


def missed_runs(jobs: DataFrame, runs: DataFrame, due_days: list[date]) -> DataFrame:
    """Return the ``due_days`` on which each cataloged job has no successful run."""
    outcomes = (
        runs.filter(F.col("pos_dt").isin([day.isoformat() for day in due_days]))
        .distinct()
        .groupBy("job_nm", F.col("pos_dt").try_cast("date").alias("pos_dt"))
        .agg(F.count("*").alias("run_count"), F.bool_or(succeeded()).alias("done"))
    )
    expected_runs = jobs.select(
        "job_nm", F.explode(date_array(due_days)).alias("pos_dt")
    )
    # Each job has one row per due day, so window partitions are bounded by len(due_days).
    last_success = F.max(F.when(F.col("done"), F.col("pos_dt"))).over(
        Window.partitionBy("job_nm").orderBy("pos_dt")
    )
    daily_status = expected_runs.join(outcomes, JOB_DATE, "left").fillna(
        {"run_count": 0, "done": False}
    )
    return (
        daily_status.withColumn("last_success", last_success)
        .filter("NOT done")
        .selectExpr(
            *JOB_DATE,
            "run_count",
            "if(run_count = 0, 'never_ran', 'only_failed') AS reason",
            "last_success",
        )
    )


def find_unpublished_files(runs: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Find files reported by successful runs but missing from ``remote_files``, matching on area and file name."""
    extracted_files = (
        runs.filter(succeeded() & F.col("area_nm").isNotNull())
        .select(
            area(),
            *JOB_DATE,
            "files_size",
            F.posexplode("extract_file_path").alias("place", "path"),
        )
        .select(
            "area",
            *JOB_DATE,
            file_name("path").alias("file_name"),
            F.get("files_size", "place").alias("size"),
        )
        .filter("file_name <> ''")
    )
    missing_files = lookup_join(
        extracted_files,
        pin(remote_files.selectExpr("area_nm AS area", "file_name").distinct()),
        ["area", "file_name"],
        "left_anti",
    )
    return missing_files.groupBy("area", *JOB_DATE, "file_name").agg(
        F.max("size").alias("size_bytes")
    )


def find_volume_anomalies(runs: DataFrame) -> DataFrame:
    """Compare each extract's volume with the rolling median of the job's previous five extract dates."""
    volumes = (
        runs.filter(succeeded())
        .groupBy("job_nm", parse_date(F.col("pos_dt")).alias("pos_dt"))
        .agg(F.max(extracted_bytes()).alias("total_bytes"))
        .filter("pos_dt IS NOT NULL AND total_bytes > 0")
    )
    # After aggregation each job has one row per date, so window partitions are bounded by the number of dates.
    baseline_window = (
        Window.partitionBy("job_nm").orderBy("pos_dt").rowsBetween(-BASELINE_DATES, -1)
    )
    recent_volumes = F.sort_array(F.collect_list("total_bytes").over(baseline_window))
    with_baseline = volumes.withColumn(
        "baseline_bytes",
        F.when(
            F.size(recent_volumes) == BASELINE_DATES,
            recent_volumes[BASELINE_DATES // 2],
        ),
    )
    return with_baseline.selectExpr(
        "*",
        f"""CASE WHEN baseline_bytes IS NULL THEN 'no_baseline'
                 WHEN {ANOMALY_FACTOR}BD * total_bytes < baseline_bytes THEN 'low'
                 WHEN total_bytes > {ANOMALY_FACTOR}BD * baseline_bytes THEN 'high'
                 ELSE 'normal' END AS verdict""",
    )


def estimate_duration_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of successful runs per area, within a rank error of 0.1 percent."""
    area_stats = (
        runs.filter(succeeded() & (F.col(END) >= F.col(START)))
        .distinct()
        .groupBy(area())
        .agg(
            F.count("*").alias("run_count"),
            F.max(duration_seconds()).alias("max_seconds"),
            F.percentile_approx(duration_seconds(), [0.5, 0.9, 0.99], 2000).alias(
                "estimates"
            ),
        )
    )
    percentile_columns = [
        f"estimates[{index}] AS p{percentile}_seconds"
        for index, percentile in enumerate((50, 90, 99))
    ]
    return area_stats.selectExpr(
        "area", "run_count", "max_seconds", *percentile_columns
    )
