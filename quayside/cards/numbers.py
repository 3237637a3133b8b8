"""Card number and identifier encryption. Plaintext card numbers exist only in expressions and are never persisted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cards import layout
from quayside.cards.layout import CARD_CIPHER, CHARSET, FILE, LINE_ID_COLUMNS
from quayside.cluster import pin
from quayside.functions.ciphers import (
    BLOCK_BYTES,
    decrypt_blocks,
    encrypt_to_hex,
    derive_date_key,
)
from quayside.functions.text import mask, pad_zeros, trim, full_match
from quayside.operators.joins import lookup_join

DEFAULT_MASK = "%%%%-%%**-****-%%%%"


def _decrypted(
    lines_df: DataFrame, hsm_keys_df: DataFrame, extra_columns: list[str]
) -> DataFrame:
    """Decrypt each detail line and return its ``status`` and ``card_number`` (null unless the status is ``ok``)."""
    raw_bytes = F.col("raw_bytes")
    has_line_key = F.col("feed").startswith(layout.TRANSACTION_FEEDS)
    first_line = F.min_by(
        F.substring(raw_bytes, 1, layout.HEADER_KEY.offset + layout.HEADER_KEY.size),
        "line_no",
    )
    header_keys_df = (
        lines_df.filter(~has_line_key)
        .groupBy(*FILE)
        .agg(layout.HEADER_KEY.text(first_line, CHARSET).alias("file_key"))
    )
    details_df = lines_df.filter(layout.starts_with(layout.DETAIL)).select(
        *LINE_ID_COLUMNS,
        *extra_columns,
        CARD_CIPHER.text(raw_bytes, "latin-1").alias("cipher"),
        F.when(has_line_key, layout.LINE_KEY.text(raw_bytes, CHARSET)).alias("own_key"),
    )
    joined_df = lookup_join(details_df, pin(header_keys_df), FILE).withColumn(
        "wrapped_key", trim(F.coalesce("own_key", "file_key"), " ")
    )
    resolved_df = lookup_join(
        joined_df,
        hsm_keys_df.filter(F.octet_length("clear_key") == 32),
        ["wrapped_key"],
    )

    is_hex = full_match(F.col("cipher"), r"\p{XDigit}{32}")
    plaintext = F.when(
        is_hex,
        decrypt_blocks(F.unhex("cipher"), F.col("clear_key").cast("binary")).cast(
            "string"
        ),
    )
    status = (
        F.when(F.col("clear_key").isNull(), "no_key")
        .when(F.col("plain").isNull(), "bad_cipher")
        .when(full_match(F.col("plain"), r"\d{16}"), "ok")
        .otherwise("bad_number")
    )
    validated_df = resolved_df.withColumn("plain", plaintext).withColumn(
        "status", status
    )
    return validated_df.selectExpr(
        *LINE_ID_COLUMNS,
        *extra_columns,
        "status",
        "if(status = 'ok', plain, NULL) AS card_number",
    )


def mask_card_numbers(
    lines_df: DataFrame, hsm_keys_df: DataFrame, pattern: str = DEFAULT_MASK
) -> DataFrame:
    """Decrypt each detail line's card number and expose only its masked form, ``masked_card``."""
    return _decrypted(lines_df, hsm_keys_df, []).select(
        *LINE_ID_COLUMNS,
        "status",
        mask(F.col("card_number"), pattern).alias("masked_card"),
    )


def rekey_lines(lines_df: DataFrame, hsm_keys_df: DataFrame) -> DataFrame:
    """Re-encrypt each detail line's card number with its business date key.

    ``new_cipher`` overwrites the old ciphertext in ``raw_bytes``. If decryption fails, the field
    is blanked, because invalid ciphertext may be a card number that was never encrypted.
    """
    new_ciphertext = encrypt_to_hex(
        F.col("card_number"), derive_date_key(F.col("pos_dt"))
    )
    rekeyed_df = (
        _decrypted(lines_df, hsm_keys_df, ["raw_bytes"])
        .withColumn("new_cipher", new_ciphertext)
        .drop("card_number")
    )
    replacement = F.coalesce("new_cipher", F.lit(" " * CARD_CIPHER.size)).cast("binary")
    return rekeyed_df.withColumn(
        "raw_bytes", F.overlay("raw_bytes", replacement, CARD_CIPHER.offset)
    )


def with_padded_cipher(df: DataFrame, column: str, key: Column) -> DataFrame:
    """Replace an identifier with its zero-padded value and ciphertext; flag ``bad_length`` if not block-aligned."""
    status = F.expr(
        "CASE WHEN padded_code IS NULL THEN 'missing' WHEN cipher_hex IS NULL THEN 'bad_length' ELSE 'ok' END"
    )
    return (
        df.withColumn("padded_code", pad_zeros(F.col(column), BLOCK_BYTES))
        .withColumn("cipher_hex", encrypt_to_hex(F.col("padded_code"), key))
        .withColumn("status", status)
        .drop(column)
    )
