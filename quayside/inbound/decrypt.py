"""OpenPGP file decryption on the executors, with no keyring or agent required on any node.

Decryption runs in a single stage: Python splits each message into rows of ciphertext, Spark's AES computes
their keystream, and Python verifies and writes the plaintext. Passphrases, unlocked keys and session keys
exist only in memory during that stage.

``senders_df`` has the columns ``area_nm``, ``pass_enc`` (the base64-encoded passphrase) and ``secret_key``.
"""

import io
import itertools
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside import storage
from quayside.cluster import pin, repartition_across_cores
from quayside.errors import ConfigError
from quayside.functions import paths
from quayside.functions.ciphers import decrypt_short_cfb, cfb_keystream
from quayside.functions.text import decode_base64
from quayside.inbound import openpgp
from quayside.operators.joins import lookup_join
from quayside.operators.per_row import (
    apply_values,
    rows_to_batches,
    flat_map_rows,
    map_batches,
    iter_batch_rows,
)
from quayside.sinks.files import FINGERPRINT
from quayside.workspace import Workspace

METHODS = PUBLIC_KEY, PASSPHRASE, EITHER = "public_key", "passphrase", "either"

_SOURCE_COLUMNS = ["source_path", "source_file_path"]
_PATH_COLUMNS = [*_SOURCE_COLUMNS, "path", "file_path"]
_RESULT_SCHEMA = f"path string, file_path string, {FINGERPRINT}, reason string"
_ENCRYPTED_KEYS_TYPE = (
    "array<struct<id: binary, key: binary, previous: binary, cipher: binary>>"
)
_CHUNK_SCHEMA = (
    "key binary, sealed_key binary, previous binary, cipher binary, reason string"
)
_CHUNKS_PER_BATCH = 256


def _split_message(
    location: str, armored: bool | None, passphrase: str | None, keys: list[dict]
):
    try:
        with storage.open_file(location) as source:
            if armored is None:
                armored = not openpgp.is_binary(
                    storage.read_range(location, 0, min(source.size(), 3))
                )
            message = (
                openpgp.dearmor(io.BufferedReader(source))
                if armored
                else storage.read_chunks(location)
            )
            for chunk in openpgp.iter_cipher_chunks(message, passphrase, keys or []):
                yield *chunk, None
    except openpgp.MessageError as error:
        yield None, None, None, None, str(error)


def _decrypted(chunks):
    for chunk in chunks:
        if chunk["reason"]:
            raise openpgp.MessageError(chunk["reason"])
        yield openpgp.xor_bytes(chunk["cipher"], chunk["keystream"])


def _write_decrypted_files(batches):
    rows = (
        dict(zip(batch.column_names, row))
        for batch in batches
        for row in iter_batch_rows(batch, batch.column_names)
    )
    for path_values, chunks in itertools.groupby(rows, itemgetter(*_PATH_COLUMNS)):
        file_info = dict(zip(_PATH_COLUMNS, path_values))
        try:
            yield file_info | storage.write_file(
                file_info["path"], openpgp.content(_decrypted(chunks))
            )._asdict()
        except openpgp.MessageError as error:
            yield file_info | {"path": None, "file_path": None, "reason": str(error)}


def _write_decrypted_batches(batches, schema):
    return rows_to_batches(_write_decrypted_files(batches), schema)


def _with_keystream(part: Column) -> Column:
    return part.withField(
        "keystream", cfb_keystream(part["previous"], part["cipher"], part["key"])
    )


def decrypt_files(
    workspace: Workspace,
    files_df: DataFrame,
    senders_df: DataFrame,
    method: str = EITHER,
    armored: bool | None = None,
    suffix: str = "_decrypted",
    remove_source: bool = False,
    folder: str | None = None,
) -> DataFrame:
    """Decrypt each listed file with the secret key or passphrase for its ``area_nm``.

    By default, the decryption method and ASCII armor are auto-detected per file.
    Output is written next to the source, or at its ``file_path`` under ``folder``, with ``.gpg``
    stripped and ``suffix`` inserted before the remaining extension.

    Returns one row per source file, identified by ``source_path`` and ``source_file_path``, with either the
    decrypted file or the failure ``reason``. Decryption failures are reported and do not fail the job.
    """
    if method not in METHODS:
        raise ConfigError(
            f"the method must be one of {', '.join(METHODS)}, not {method!r}"
        )

    def build_output_path(path_col: str) -> Column:
        return paths.with_suffix(F.regexp_replace(path_col, r"\.gpg\z", ""), suffix)

    paths_df = repartition_across_cores(files_df).select(
        F.col("path").alias("source_path"),
        F.col("file_path").alias("source_file_path"),
        (
            paths.safe_join(folder, build_output_path("file_path"))
            if folder
            else build_output_path("path")
        ).alias("path"),
        build_output_path("file_path").alias("file_path"),
        F.lit(armored).cast("boolean").alias("armored"),
        "area_nm",
    )
    messages_df = lookup_join(paths_df, senders_df, ["area_nm"]).withColumn(
        "passphrase", decode_base64(F.col("pass_enc"))
    )
    if method == PASSPHRASE:
        messages_df = messages_df.withColumn(
            "keys", F.lit(None).cast(_ENCRYPTED_KEYS_TYPE)
        )
    else:
        encrypted_keys = apply_values(
            openpgp.locked_keys, _ENCRYPTED_KEYS_TYPE, "secret_key", "passphrase"
        )
        messages_df = messages_df.withColumn("keys", encrypted_keys).withColumn(
            "keys", F.transform("keys", _with_keystream)
        )
    if method == PUBLIC_KEY:
        messages_df = messages_df.withColumn("passphrase", F.lit(None).cast("string"))

    input_cols = ["source_path", "armored", "passphrase", "keys"]
    chunks_df = flat_map_rows(
        messages_df,
        _split_message,
        input_cols,
        _CHUNK_SCHEMA,
        _PATH_COLUMNS,
        _CHUNKS_PER_BATCH,
    )
    # Skip the first byte of the decrypted session key, which is the algorithm ID.
    session_key = F.coalesce(
        F.substr(decrypt_short_cfb(F.col("sealed_key"), F.col("key")), F.lit(2)), "key"
    )
    keystream = cfb_keystream(F.col("previous"), F.col("cipher"), session_key).alias(
        "keystream"
    )
    keystream_df = chunks_df.select(*_PATH_COLUMNS, "cipher", keystream, "reason")
    results_df = pin(
        map_batches(
            keystream_df, _write_decrypted_batches, _SOURCE_COLUMNS, _RESULT_SCHEMA
        )
    )

    workspace.report(
        "undecrypted_files",
        results_df.filter("reason IS NOT NULL").select("source_path", "reason"),
    )
    if remove_source:
        workspace.retire(
            results_df.filter("reason IS NULL AND path <> source_path").selectExpr(
                "source_path AS path"
            )
        )
    return results_df
