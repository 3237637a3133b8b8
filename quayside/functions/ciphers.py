"""AES modes that Spark lacks, implemented on top of its padded ECB mode.

ECB encrypts each block independently. Padding block-aligned input therefore only appends one block, which
depends only on the key: it can be stripped after encryption and appended again before decryption.
"""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quayside.errors import ConfigError

BLOCK_BYTES = 16


def aes_key(key: str, key_type: str = "text") -> Column:
    """Validate a ``text`` or ``hex`` AES key and return it as a column.

    The key is passed as a scalar subquery because a literal would leak into query plans and event logs.
    """
    if key_type not in ("text", "hex"):
        raise ConfigError(f"key_type must be 'text' or 'hex', not {key_type!r}")
    try:
        key_bytes = bytes.fromhex(key) if key_type == "hex" else key.encode()
    except ValueError:
        raise ConfigError("the key is not written in hex") from None
    if len(key_bytes) not in (16, 24, 32):
        raise ConfigError(f"an AES key has 16, 24 or 32 bytes, not {len(key_bytes)}")
    return (
        SparkSession.active().createDataFrame(pa.table({"key": [key_bytes]})).scalar()
    )


def derive_date_key(business_date: Column) -> Column:
    """Derive the key for a business date: the SHA-256 digest of YYYY-MM-DD."""
    return F.unhex(F.sha2(business_date.cast("string"), 256))


def is_block_aligned(value: Column) -> Column:
    """Check whether the byte length is a positive multiple of the block size. Returns null for null input."""
    size = F.octet_length(value)
    return (size > 0) & (size % BLOCK_BYTES == 0)


def _encrypt_padded(plaintext: Column, key: Column) -> Column:
    return F.aes_encrypt(plaintext, key, F.lit("ECB"), F.lit("PKCS"))


def encrypt_to_hex(plaintext: Column, key: Column) -> Column:
    """Encrypt with unpadded AES-ECB and return lowercase hex, or null if ``plaintext`` is not block-aligned."""
    ciphertext = F.substring(
        _encrypt_padded(plaintext.cast("binary"), key), 1, F.octet_length(plaintext)
    )
    return F.when(is_block_aligned(plaintext), F.lower(F.hex(ciphertext)))


def decrypt_blocks(ciphertext: Column, key: Column) -> Column:
    """Decrypt block-aligned ciphertext with unpadded AES-ECB."""
    padded = F.concat(ciphertext, _encrypt_padded(F.lit(b""), key))
    return F.aes_decrypt(padded, key, F.lit("ECB"), F.lit("PKCS"))


def cfb_keystream(previous_block: Column, ciphertext: Column, key: Column) -> Column:
    """Return the AES-CFB keystream to XOR with the ciphertext. It may be longer than the ciphertext.

    Each keystream block is the encryption of the previous ciphertext block, so one ECB call computes them all.
    """
    return _encrypt_padded(F.concat(previous_block, ciphertext), key)


def decrypt_short_cfb(ciphertext: Column, key: Column) -> Column:
    """Decrypt a short AES-CFB ciphertext with an all-zero IV."""

    def to_byte_array(data: Column) -> Column:
        hex_pairs = F.regexp_extract_all(F.hex(data), F.lit("(..)"))
        return F.transform(hex_pairs, lambda pair: F.conv(pair, 16, 10).cast("int"))

    keystream = cfb_keystream(F.lit(bytes(BLOCK_BYTES)), ciphertext, key)
    plaintext = F.zip_with(
        to_byte_array(ciphertext),
        to_byte_array(keystream),
        lambda x, y: x.bitwiseXOR(y),
    )
    return F.unhex(
        F.array_join(
            F.transform(plaintext, lambda byte: F.lpad(F.hex(byte), 2, "0")), ""
        )
    )
