"""Jobs that process the card files in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cards import deliveries, handover, keys, layout, numbers, zipped
from quayside.cards.keys import KeyFormat, KeyPosition
from quayside.cluster import pin, repartition_scan_if_needed, store
from quayside.functions import paths
from quayside.functions.ciphers import aes_key
from quayside.functions.delimited import Dialect
from quayside.inbound.landing import restore_landing
from quayside.operators.joins import lookup_join
from quayside.sinks.tables import Table, save_with_quarantine
from quayside.sources.datasets import load_table
from quayside.sources.fixed_width import Layout
from quayside.workspace import Workspace

KEY_IN_HEADER = KeyPosition(
    layout.HEADER_KEY.offset, layout.HEADER_KEY.size, footer_lines=1
)
KEY_IN_BODY = KeyPosition(
    layout.LINE_KEY.offset, layout.LINE_KEY.size, header_lines=1, footer_lines=1
)
RECEIVER_FORMAT = KeyFormat(
    ("KEY_DATE", "MADE_ON", "KEY", "WRAPPED", "FILE"), Dialect(";", "'", quoting="all")
)
# Insecure placeholder; production runs must pass their own key.
EXAMPLE_KEY = "0123456789abcdef" * 2

_KEY_COLUMNS = [
    "key_no",
    "hsm_key",
    "date_of_key",
    "date_of_generated_key",
    "encrypted_key",
]


def _load_card_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "card_lines")


def _load_hsm_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hsm_keys")


def _restore_deliveries(
    workspace: Workspace, data_dir: str, feed_prefix: str
) -> DataFrame:
    """Rebuild the files of feeds matching ``feed_prefix`` from stored lines and list them with delivery columns."""
    cards_dir = workspace.path("cards")
    layout.write_card_files(
        _load_card_lines(workspace.spark, data_dir).filter(
            F.col("feed").startswith(feed_prefix)
        ),
        cards_dir,
    )
    files_df = layout.find_card_files(workspace.spark, cards_dir)
    delivery_name = layout.delivery_name()
    key_path = paths.sibling_path(
        "path", paths.segment(F.concat(delivery_name, F.lit(keys.EXTENSION)))
    )
    return files_df.withColumns(
        {
            "data_file_name": delivery_name,
            "key_path": key_path,
            "file_order": F.col("file_no"),
        }
    )


def fixed_width_load(
    spark: SparkSession, data_dir: str, detail_layout: Layout = layout.DETAIL_LAYOUT
) -> DataFrame:
    """Load all card files into a typed table using ``detail_layout``, skipping header and footer lines."""
    workspace = Workspace(spark)
    line_mapping_df = store(
        layout.write_card_files(
            _load_card_lines(spark, data_dir), workspace.path("cards")
        )
    )
    parsed_df = detail_layout.read(
        layout.find_card_files(spark, workspace.path("cards")), layout.FILE
    )
    remapped_df = lookup_join(
        parsed_df, line_mapping_df, layout.LINE_ID_COLUMNS
    ).withColumn("line_no", F.coalesce("stored_no", "line_no"))
    details_df = remapped_df.drop("stored_no")
    return Table.save(
        workspace, workspace.path("card_details"), details_df, ["pos_dt"]
    ).read()


def legacy_charset_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each delivery's Windows-1252 files into one UTF-8 file and return its statistics."""
    return deliveries.convert_to_utf8(
        _load_card_lines(spark, data_dir), Workspace(spark).path("converted")
    )


def card_trailer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each card file's header, trailer and detail count, and report the files that fail."""
    results_df = pin(deliveries.check_trailers(_load_card_lines(spark, data_dir)))
    Workspace(spark).report("faulty_card_files", results_df.filter("verdict <> 'ok'"))
    return results_df


def key_file_from_header(
    spark: SparkSession, data_dir: str, position: KeyPosition = KEY_IN_HEADER
) -> DataFrame:
    """Generate key files for the master feeds, which have one wrapped key in each delivery's header."""
    workspace = Workspace(spark)
    files_df = _restore_deliveries(workspace, data_dir, layout.MASTER_FEEDS)
    key_files = keys.write_header_keys(
        workspace, files_df, position, _load_hsm_keys(spark, data_dir)
    )
    return key_files.keys.select(
        "data_file_name",
        "date_of_key",
        "date_of_generated_key",
        "encrypted_key",
        "status",
    )


def key_file_from_body(
    spark: SparkSession, data_dir: str, position: KeyPosition = KEY_IN_BODY
) -> DataFrame:
    """Generate key files for the transaction feeds, which have one wrapped key per line."""
    workspace = Workspace(spark)
    files_df = _restore_deliveries(workspace, data_dir, layout.TRANSACTION_FEEDS)
    return keys.write_body_keys(
        workspace, files_df, position, _load_hsm_keys(spark, data_dir)
    ).keys.select("data_file_name", *_KEY_COLUMNS)


def key_file_from_archive(
    spark: SparkSession, data_dir: str, position: KeyPosition = KEY_IN_BODY
) -> DataFrame:
    """Extract dated card archives, generate one key file per archive and publish it with the archive members."""
    workspace = Workspace(spark)
    landing = restore_landing(workspace, data_dir, ".zip")
    members_df = zipped.unpack_deliveries(
        workspace, landing, workspace.path("quarantine")
    )
    hsm_keys_df = _load_hsm_keys(spark, data_dir)
    target_dir = workspace.path("target")
    keys_df = zipped.publish_with_keys(
        workspace, landing, members_df, position, hsm_keys_df, target_dir
    )
    return keys_df.select("archive_path", *_KEY_COLUMNS)


def key_file_handover(
    spark: SparkSession, data_dir: str, key_format: KeyFormat = RECEIVER_FORMAT
) -> DataFrame:
    """Write key files in the receiver's format and verify that those files alone can decrypt the card numbers."""
    workspace = Workspace(spark)
    details_df = handover.transaction_details(_load_card_lines(spark, data_dir))
    key_files_df = handover.write_key_files(
        workspace,
        details_df,
        _load_hsm_keys(spark, data_dir),
        workspace.path("keys"),
        key_format,
    )
    return handover.verify_key_files(key_files_df, details_df, key_format)


def key_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage statistics and the HSM lookup status for each wrapped key in use."""
    return keys.compute_key_coverage(
        _load_card_lines(spark, data_dir), _load_hsm_keys(spark, data_dir)
    )


def card_number_decrypt_mask(
    spark: SparkSession, data_dir: str, pattern: str = numbers.DEFAULT_MASK
) -> DataFrame:
    """Decrypt the card numbers in all detail lines and expose only their masked form."""
    return numbers.mask_card_numbers(
        _load_card_lines(spark, data_dir), _load_hsm_keys(spark, data_dir), pattern
    )


def card_number_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-encrypt card numbers from the senders' keys to a single key per business date."""
    workspace = Workspace(spark)
    rekeyed_df = numbers.rekey_lines(
        _load_card_lines(spark, data_dir), _load_hsm_keys(spark, data_dir)
    )
    saved_df = save_with_quarantine(
        workspace, rekeyed_df, workspace.path("rekeyed"), ["pos_dt"]
    )
    return saved_df.select(*layout.LINE_ID_COLUMNS, "new_cipher")


def field_pad_encrypt(
    spark: SparkSession, data_dir: str, key: str = EXAMPLE_KEY, key_type: str = "text"
) -> DataFrame:
    """Zero-pad and encrypt each debtor code, flagging codes that are not block-aligned after padding."""
    codes_df = load_table(spark, data_dir, "purchase_refs").select(
        "pur_ref_no", "version_no", "debtor_code"
    )
    return numbers.with_padded_cipher(
        repartition_scan_if_needed(codes_df), "debtor_code", aes_key(key, key_type)
    )
