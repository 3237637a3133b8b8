"""Change data capture (CDC) by diffing two full snapshots, for sources without change tracking."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cluster import store
from quayside.extracts.job import ExtractJob, Records
from quayside.functions.delimited import column_named, quote_identifier


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changed rows with their ``change_type`` and, for updates, ``changed_columns``.

    Keys must be unique within each snapshot. A ``delete`` contains the old values; an ``insert`` or
    ``update`` contains the new ones. All comparisons are null-safe, including those on the join keys.
    """

    def to_structs(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            *(F.struct(*map(column_named, names)) for names in (keys, new_df.columns))
        ).toDF("key", alias)

    before, after = F.col("before"), F.col("after")
    diff_df = (
        to_structs(old_df, "before")
        .join(to_structs(new_df, "after"), "key", "full")
        .filter(~before.eqNullSafe(after))
    )
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(after[name]), name)
            for name in new_df.columns
        )
    )
    return diff_df.select(
        change_type.alias("change_type"),
        F.when(change_type == "update", changed_columns)
        .otherwise("")
        .alias("changed_columns"),
        F.coalesce(after, before).alias("row"),
    ).select("change_type", "changed_columns", "row.*")


def deliver_changes(
    job: ExtractJob,
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    pos_dt: date,
) -> DataFrame:
    """Extract the changed rows in key order, write their count to a control file, and return them."""
    changes_df = store(diff_snapshots(old_df, new_df, keys))
    job.run(
        Records.delimited(changes_df, pos_dt, [quote_identifier(key) for key in keys]),
        [pos_dt],
    )
    return changes_df
