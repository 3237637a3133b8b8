"""Column expressions for parsing and safely joining file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.text import empty_to_null, replace, full_match
from quayside.storage import require_unambiguous_location

Text = Column | str


def file_name(path: Text) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Text) -> Column:
    """Return everything before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def area_from_path(path: Text) -> Column:
    """Return the first segment of a landed file's path, which identifies the source area."""
    return F.substring_index(path, "/", 1)


def source_dir_from_path(path: Text) -> Column:
    """Return the ``area/job`` prefix of a landed file's path at any depth, or null if there is none."""
    return empty_to_null(F.regexp_extract(path, r"\A([^/]*/[^/]*)/", 1))


def extension(path: Text) -> Column:
    """Return the last file extension, including its dot. Leading dots in the file name are ignored."""
    return F.regexp_extract(file_name(path), r"(?s)\A\.*[^.].*(\.[^.]*)\z", 1)


def without_extension(path: Text) -> Column:
    return F.left(path, F.length(path) - F.length(extension(path)))


def with_suffix(path: Text, suffix: str) -> Column:
    """Insert a suffix before the extension, or append it if there is no extension."""
    return F.concat(without_extension(path), F.lit(suffix), extension(path))


def sibling_path(path: Text, name: Column) -> Column:
    """Return the path of ``name`` in the same folder as ``path``."""
    return F.concat(F.regexp_extract(path, r"(?s)\A(.*/)", 1), name)


def last_eight_digits(name: Text) -> Column:
    """Return the last eight consecutive digits of a name (usually its date), or null if there are none."""
    return empty_to_null(F.regexp_extract(name, r"(?s)\A.*(\d{8})", 1))


def segment(value: Column) -> Column:
    """Escape any string as a single path segment. Ordinary names are unchanged."""
    escaped = replace(replace(value, "%", "%25"), "/", "%2F")
    return F.when(full_match(value, r"\.{0,2}"), F.concat(F.lit("%"), value)).otherwise(
        escaped
    )


def segment_value(name: Column) -> Column:
    """Unescape a path segment produced by :func:`segment`."""
    return replace(
        replace(F.regexp_replace(name, r"\A%(?=\.{0,2}\z)", ""), "%2F", "/"), "%25", "%"
    )


def safe_join(base_dir: str, *parts: Text) -> Column:
    """Join path parts under ``base_dir``. A ``..`` segment fails the job, to prevent path traversal."""
    relative_path = F.concat_ws("/", *parts)
    error = F.raise_error(
        F.concat(F.lit(f"path leads outside {base_dir}: "), relative_path)
    )
    validated_path = F.when(relative_path.rlike(r"(\A|/)\.\.(/|\z)"), error).otherwise(
        relative_path
    )
    return F.concat(
        F.lit(require_unambiguous_location(base_dir).rstrip("/") + "/"), validated_path
    )


def relative_to(path: Text, base_dir: str) -> Column:
    """Return the path relative to ``base_dir``; the inverse of :func:`safe_join`."""
    return F.substr(path, F.lit(len(base_dir.rstrip("/")) + 2))
