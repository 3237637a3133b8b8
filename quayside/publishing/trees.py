"""Publish directory trees recursively."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.errors import TransferError
from quayside.functions import paths
from quayside.operators.joins import lookup_join
from quayside.sinks.files import FileCopier, require_copied
from quayside.sources.listing import list_files
from quayside.workspace import Workspace


def _ancestor_folders(path_col: str) -> Column:
    segments = F.split(path_col, "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    return F.transform(
        folders, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "/")
    )


def select_tree_files(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Select the listed files at any depth under each ``source_dir`` and add their ``relative_path``."""
    with_ancestors = files.withColumn(
        "source_dir", F.explode(_ancestor_folders("file_path"))
    )
    matched = lookup_join(with_ancestors, folders, ["source_dir"], "left_semi")
    return matched.withColumn(
        "relative_path", F.substr("file_path", F.length("source_dir") + 2)
    )


def tree_target_path(target: str) -> Column:
    """Return the target path for a :func:`select_tree_files` row, using a separate folder per ``source_dir``."""
    return paths.safe_join(target, paths.segment(F.col("source_dir")), "relative_path")


def list_published_trees(
    workspace: Workspace, folders: DataFrame, target: str
) -> DataFrame:
    """List the published files for the given ``source_dir`` values, with the schema of :func:`select_tree_files`."""
    top_folder = F.substring_index("file_path", "/", 1)
    path_cols = {
        "source_dir": paths.segment_value(top_folder),
        "relative_path": F.substr("file_path", F.length(top_folder) + 2),
    }
    return lookup_join(
        list_files(workspace.spark, target).withColumns(path_cols),
        folders,
        ["source_dir"],
        "left_semi",
    )


def publish_trees(
    workspace: Workspace, folders: DataFrame, files: DataFrame, target: str
) -> DataFrame:
    """Mirror each ``source_dir`` to its target folder and return the resulting file listing.

    Stale and partially written files are removed and identical files are skipped, so an
    interrupted job can safely be rerun.
    """
    join_keys = ["source_dir", "relative_path"]
    source_files = select_tree_files(files, folders)
    if storage.exists(target):
        workspace.retire(
            list_published_trees(workspace, folders, target).join(
                source_files, join_keys, "left_anti"
            )
        )
    require_copied(
        FileCopier(skip_identical=True).copy_all(source_files, tree_target_path(target))
    )
    published = list_published_trees(workspace, folders, target)
    if missing := source_files.join(
        published, [*join_keys, "size_bytes"], "left_anti"
    ).first():
        raise TransferError(f"{missing.path} is not in the target")
    return published
