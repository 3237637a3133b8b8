"""Reconcile landed files against the text listing of each area's remote folder."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.control import files as control
from quayside.functions import paths
from quayside.functions.text import replace, concat_sorted, trim
from quayside.operators.joins import lookup_join
from quayside.operators.name_matching import match_prefixes
from quayside.schedule.catalog import dated_prefix

_FILE_KEYS = ["area_nm", "file_name"]
# Size units used in remote listings, in ascending powers of 1024.
_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB")


def parse_listing(listing: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse lines like ``INFO: folder/name;  Content Length: 1.20 KiB`` into ``area_nm`` and ``file_name`` rows."""
    entry_path = F.substring_index(replace("entry_text", "INFO: ", ""), ";", 1)
    file_name = trim(paths.file_name(entry_path), ".").alias("file_name")
    return listing.select("area_nm", file_name, *extra_cols).filter("file_name <> ''")


def _local_names(files: DataFrame, *extra_cols: str) -> DataFrame:
    return files.select(
        paths.area_from_path("file_path").alias("area_nm"),
        paths.file_name("file_path").alias("file_name"),
        paths.source_dir_from_path("file_path").alias("source_dir"),
        *extra_cols,
    )


def diff_file_names(files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Find each area's ``local_only`` and ``remote_only`` file names in a single shuffle."""
    local_files = _local_names(files).select(*_FILE_KEYS, F.lit(True).alias("is_local"))
    grouped = local_files.union(remote_files.select(*_FILE_KEYS, F.lit(False))).groupBy(
        *_FILE_KEYS
    )
    presence_flags = grouped.agg(
        F.bool_and("is_local").alias("only_local"),
        F.bool_or("is_local").alias("ever_local"),
    )
    return presence_flags.filter("only_local OR NOT ever_local").selectExpr(
        *_FILE_KEYS, "if(only_local, 'local_only', 'remote_only') AS side"
    )


def find_missing_by_folder(files: DataFrame, remote_files: DataFrame) -> DataFrame:
    """Check that each job folder's file names are a subset of its area's remote listing, and report missing names."""
    local_files = _local_names(files).filter("source_dir IS NOT NULL").distinct()
    joined = lookup_join(
        local_files,
        pin(remote_files.distinct().withColumn("is_listed", F.lit(True))),
        _FILE_KEYS,
    )
    missing_name = F.when(F.col("is_listed").isNull(), F.col("file_name"))
    return joined.groupBy("source_dir").agg(
        F.count("*").alias("name_count"),
        F.count(missing_name).alias("missing_count"),
        (F.count(missing_name) == 0).alias("is_subset"),
        concat_sorted(missing_name).alias("missing_names"),
    )


def find_size_mismatches(files: DataFrame, listing: DataFrame) -> DataFrame:
    """Find files whose listed remote sizes all differ from the local size, indicating truncated or stale copies.

    Listings show sizes to two decimal places of a unit. The local size is truncated to the same format and
    matches if the listed value is equal or 0.01 higher. This keeps the comparison an equi-join.
    """
    size_regex = rf"Content Length: (\d{{1,4}}\.\d\d) ({'|'.join(_UNITS)})"
    hundredths = replace(
        F.regexp_extract("entry_text", size_regex, 1), ".", ""
    ).try_cast("bigint")
    unit_index = (
        F.array_position(
            F.lit(list(_UNITS)), F.regexp_extract("entry_text", size_regex, 2)
        )
        - 1
    )
    remote_sizes = pin(
        parse_listing(listing, hundredths.alias("hundredths"), unit_index.alias("unit"))
        .dropna()
        .distinct()
    )
    max_sizes = remote_sizes.groupBy(*_FILE_KEYS).agg(
        F.expr("floor(max(hundredths * pow(1024, unit) / 100)) AS listed_bytes")
    )
    accepted_sizes = remote_sizes.withColumn(
        "hundredths", F.expr("explode(array(hundredths, hundredths - 1))")
    )

    local_sizes = (
        _local_names(files, "file_path", "size_bytes")
        .withColumn("unit", F.expr("(length(bin(size_bytes)) - 1) DIV 10"))
        .withColumn(
            "hundredths", F.expr("shiftright(size_bytes * 100, CAST(10 * unit AS int))")
        )
    )
    unmatched = lookup_join(
        local_sizes, accepted_sizes, [*_FILE_KEYS, "unit", "hundredths"], "left_anti"
    )
    return lookup_join(unmatched, pin(max_sizes), _FILE_KEYS, "inner").select(
        "file_path", "size_bytes", "listed_bytes"
    )


def find_superseded_names(
    files: DataFrame, rules: DataFrame, scope_col: str
) -> DataFrame:
    """Join each rule to the file names that start with its ``prefix``, always excluding control files."""
    return match_prefixes(
        files.filter(~F.col("file_name").endswith(control.EXTENSION)), rules, scope_col
    )


def build_cleanup_plan(
    jobs: DataFrame, remote_files: DataFrame, pos_dt: date
) -> DataFrame:
    """List the remote files that must be removed before each job republishes a business date."""
    rules = jobs.filter("area_nm IS NOT NULL AND file_pattern IS NOT NULL").select(
        "job_nm",
        F.lower("area_nm").alias("area_nm"),
        dated_prefix(F.lit(pos_dt)).alias("prefix"),
    )
    return find_superseded_names(remote_files.distinct(), rules, "area_nm").select(
        "job_nm", "file_name", "area_nm", "prefix"
    )
