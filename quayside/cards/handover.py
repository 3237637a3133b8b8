"""Write key files for a receiver and verify that those files alone can decrypt the delivered card numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.cards import keys, layout
from quayside.cards.keys import KeyFormat
from quayside.cluster import store
from quayside.functions import paths
from quayside.functions.ciphers import decrypt_blocks, derive_date_key
from quayside.functions.text import decode, empty_to_null, full_match
from quayside.operators.joins import lookup_join
from quayside.sources.records import read_records, with_record_at
from quayside.workspace import Workspace

CARD_KEY_BYTES = 32


def transaction_details(lines_df: DataFrame) -> DataFrame:
    """Select the line id columns, ``hsm_key`` (null if blank) and card ``cipher`` from transaction detail lines."""
    ciphertext = layout.CARD_CIPHER.text(F.col("raw_bytes"), "latin-1").alias("cipher")
    details_df = lines_df.filter(
        F.col("feed").startswith(layout.TRANSACTION_FEEDS)
        & layout.starts_with(layout.DETAIL)
    )
    return details_df.select(
        *layout.LINE_ID_COLUMNS,
        empty_to_null(keys.transaction_key()).alias("hsm_key"),
        ciphertext
    )


def write_key_files(
    workspace: Workspace,
    details_df: DataFrame,
    hsm_keys_df: DataFrame,
    output_dir: str,
    key_format: KeyFormat,
) -> DataFrame:
    """Write each delivery's usable keys to its key file, report the other keys, and return the written files."""
    delivery_name = layout.delivery_name()
    delivery_columns = {
        "data_file_name": delivery_name,
        "key_path": paths.safe_join(
            output_dir,
            paths.segment(F.concat(delivery_name, F.lit(key_format.extension))),
        ),
        "file_order": F.col("file_no"),
    }
    card_keys_df = hsm_keys_df.filter(F.octet_length("clear_key") == CARD_KEY_BYTES)
    encrypted_keys_df = keys.encrypt_distinct_keys(
        workspace, details_df.withColumns(delivery_columns), card_keys_df
    )
    deliveries_df = encrypted_keys_df.select(
        "key_path", "data_file_name", "pos_dt"
    ).distinct()
    return keys.write_key_records(
        encrypted_keys_df.filter("encrypted_key IS NOT NULL"), deliveries_df, key_format
    ).files


def _read_key_files(files_df: DataFrame, key_format: KeyFormat) -> DataFrame:
    dialect = key_format.dialect
    headers_df = with_record_at(files_df, 1, dialect.quote).withColumn(
        "header", decode(F.col("raw"), dialect.encoding)
    )
    records_df = read_records(store(headers_df.drop("raw")), ["header"], dialect.quote)
    fields = F.transform(
        dialect.split(decode(F.col("raw"), dialect.encoding)), dialect.unquote
    )
    parsed_df = records_df.filter(F.col("record_no") > int(dialect.header)).withColumn(
        "fields", fields
    )
    return parsed_df.select(
        "header",
        *(F.get("fields", i).alias(name) for i, name in enumerate(keys.BODY_KEY_FIELDS))
    )


def verify_key_files(
    files_df: DataFrame, details_df: DataFrame, key_format: KeyFormat
) -> DataFrame:
    """For each key file record, count the detail lines that use its key and those that decrypt to 16 digits.

    Plaintext keys and card numbers exist only within a single expression.
    """
    named_df = details_df.withColumn("data_file_name", layout.delivery_name())
    joined_df = lookup_join(
        named_df,
        store(_read_key_files(files_df, key_format)),
        ["data_file_name", "hsm_key"],
        "inner",
    )
    clear_key = decrypt_blocks(
        F.unhex("encrypted_key"), derive_date_key(F.col("date_of_key"))
    )
    card_number = F.when(
        full_match(F.col("cipher"), r"\p{XDigit}{32}"),
        decrypt_blocks(F.unhex("cipher"), clear_key),
    )
    return joined_df.groupBy(
        *layout.DELIVERY_COLUMNS, "hsm_key", "encrypted_key", "header"
    ).agg(
        F.count("*").alias("detail_count"),
        F.count_if(full_match(card_number.cast("string"), r"\d{16}")).alias(
            "opened_count"
        ),
    )
