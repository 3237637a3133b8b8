"""Process card files that arrive in dated zip archives, one delivery per archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cards import keys
from quayside.cards.keys import KeyPosition
from quayside.cluster import pin
from quayside.functions import paths
from quayside.functions.dates import parse_compact_date
from quayside.inbound.archives import quarantine_bad_archives, unpack
from quayside.inbound.landing import Landing
from quayside.operators.joins import lookup_join
from quayside.operators.name_matching import wildcard_match
from quayside.sinks.files import FileCopier, require_copied
from quayside.workspace import Workspace

CARD_MEMBER_GLOB = "cardtxn_*.txt"


def unpack_deliveries(
    workspace: Workspace, landing: Landing, quarantine_dir: str
) -> DataFrame:
    """Extract ``*_YYYYMMDD.zip`` archives in place and add the archive date to each member as ``pos_dt``."""
    archive_date = parse_compact_date(
        F.regexp_extract("file_path", r"_(\d{8})\.zip\z", 1)
    )
    archives_df = (
        landing.files().withColumn("pos_dt", archive_date).filter("pos_dt IS NOT NULL")
    )
    return quarantine_bad_archives(
        unpack(workspace, archives_df, landing.folder, keep=["pos_dt"]), quarantine_dir
    )


def publish_with_keys(
    workspace: Workspace,
    landing: Landing,
    members_df: DataFrame,
    position: KeyPosition,
    hsm_keys_df: DataFrame,
    target_dir: str,
) -> DataFrame:
    """Generate a key file for each archive that contains card files and publish it with the archive members.

    Returns the key file records, each with its ``archive_path``.
    """
    delivery_name = paths.without_extension(paths.file_name("archive_path"))
    delivery_columns = {
        "data_file_name": delivery_name,
        "key_path": paths.safe_join(
            landing.folder, "out_dir", F.concat(delivery_name, F.lit(keys.EXTENSION))
        ),
        "file_order": F.col("member_name"),
    }
    card_files_df = members_df.filter(
        wildcard_match(paths.file_name("member_name"), F.lit(CARD_MEMBER_GLOB))
    ).withColumns(delivery_columns)
    key_files = keys.write_body_keys(workspace, card_files_df, position, hsm_keys_df)

    deliveries_df = pin(card_files_df.select("archive_path", "key_path").distinct())
    matched_members_df = lookup_join(
        members_df, deliveries_df, ["archive_path"], "left_semi"
    )
    outbound_df = matched_members_df.select("path", "size_bytes").union(
        key_files.files.select("path", "size_bytes")
    )
    require_copied(
        FileCopier().copy_all(
            outbound_df,
            paths.safe_join(target_dir, paths.relative_to("path", landing.folder)),
        )
    )
    return lookup_join(key_files.keys, deliveries_df, ["key_path"])
