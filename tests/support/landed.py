"""Helpers for reading inbound files and archives in memory."""

import io
import zipfile
import zlib


def get_files_by_suffix(tables, suffix):
    return [
        (row["file_path"], row["file_bytes"])
        for row in tables["inbound_files"]
        if row["file_path"].endswith(suffix)
    ]


def read_archive_members(content):
    """Return a ZIP archive's file contents by name, or None if it is corrupt, is empty or has unsafe paths."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            entries = {
                entry.filename: archive.read(entry) for entry in archive.infolist()
            }
    except (zipfile.BadZipFile, zlib.error, ValueError, EOFError):
        return None
    if not entries or any(
        name.startswith("/") or "/../" in f"/{name}/" for name in entries
    ):
        return None
    return {name: data for name, data in entries.items() if not name.endswith("/")}
