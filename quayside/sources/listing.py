"""Folder listings as DataFrames.

Jobs exchange file listings as rows with ``path`` (the full location), ``file_path`` (relative to
the listed folder) and ``size_bytes``. Listings are materialized, so repeated reads
are cheap and always return the same files.
"""

import re
from collections import deque
from functools import reduce
from time import monotonic, sleep

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import repartition_across_cores, store
from quayside.operators.name_matching import wildcard_match
from quayside.operators.per_row import flat_map_rows

WALK_SECONDS = 1.0

# File names compress so well that, without a cap, a single task would read millions of them.
_ENTRIES_PER_FILE = 5000
_ENTRY = (
    "file_path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List all files, including hidden and empty ones, as ``path``, ``file_path``, ``size_bytes`` and ``modified_at``.

    The listing runs on executors. After spending ``WALK_SECONDS`` on one tree, a task defers its
    unvisited subfolders to the next pass, so large or skewed trees are listed in parallel.
    """
    root = storage.require_unambiguous_location(folder).rstrip("/") + "/"
    time_budget = WALK_SECONDS

    def walk(start_prefix):
        queue = deque([start_prefix])
        deadline = monotonic() + time_budget
        while queue:
            prefix = queue.popleft()
            for entry in storage.entries(root + prefix):
                if not entry.is_folder:
                    yield prefix + entry.name, False, entry.size_bytes, entry.modified_at
                elif recursive:
                    queue.append(f"{prefix}{entry.name}/")
            if monotonic() >= deadline:
                break
        yield from ((prefix, True, None, None) for prefix in queue)

    dfs = []
    prefixes_df = spark.sql("SELECT '' AS file_path")
    while True:
        dfs.append(
            store(
                flat_map_rows(prefixes_df, walk, ["file_path"], _ENTRY, keep=[]),
                rows_per_file=_ENTRIES_PER_FILE,
            )
        )
        unvisited_df = dfs[-1].filter("is_folder")
        if not recursive or unvisited_df.isEmpty():
            break
        prefixes_df = repartition_across_cores(unvisited_df, "file_path")
    files = reduce(DataFrame.union, dfs).filter("NOT is_folder")
    return files.select(
        F.concat(F.lit(root), "file_path").alias("path"),
        "file_path",
        "size_bytes",
        "modified_at",
    )


def split_pattern(pattern: str) -> tuple[str, str]:
    """Split a glob pattern into the base folder before its first wildcard and the relative pattern."""
    folder, slash, _ = re.split(r"[*?]", pattern)[0].rpartition("/")
    return (folder + slash or "."), pattern[len(folder + slash) :]


def _list_matching_files(spark: SparkSession, pattern: str) -> DataFrame:
    folder, relative_pattern = split_pattern(pattern)
    any_depth = "**" in relative_pattern
    files = list_files(spark, folder, recursive=any_depth or "/" in relative_pattern)
    depth_matches = F.lit(any_depth) | (
        F.regexp_count("file_path", F.lit("/")) == relative_pattern.count("/")
    )
    return files.filter(
        depth_matches & wildcard_match(F.col("file_path"), F.lit(relative_pattern))
    )


def find_files(
    spark: SparkSession,
    pattern: str,
    quiet_seconds: float = 0,
    timeout_seconds: float = 3600,
) -> DataFrame:
    """List the files matching a glob pattern with ``*`` and ``?``. Only a pattern with ``**`` matches at any depth.

    With ``quiet_seconds``, poll until no file has been added or modified for that long.
    """
    deadline = monotonic() + timeout_seconds
    files = _list_matching_files(spark, pattern)
    while quiet_seconds:
        sleep(quiet_seconds)
        prev_files = files
        files = _list_matching_files(spark, pattern)
        if files.subtract(prev_files).isEmpty():
            break
        if monotonic() > deadline:
            raise TimeoutError(f"files matching {pattern} are still being written")
    return files
