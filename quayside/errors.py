"""Exception types for failures that callers may want to handle separately."""

import contextlib
import re
from collections.abc import Iterator

from pyspark.errors import PythonException


class LandingError(Exception):
    """Base class for all errors that jobs raise explicitly."""


class ConfigError(LandingError, ValueError):
    """A setting is missing, unknown or conflicts with another."""


class NoRecordError(LandingError):
    """An extract returned no rows but is configured to require them."""


class NoFilesError(LandingError):
    """A job found no non-empty files but is configured to require them."""


class BadFileError(LandingError):
    """A file cannot be unpacked, decrypted or assigned a key."""


class TransferError(LandingError):
    """A file could not be transferred to its target folder."""


class CountMismatchError(LandingError):
    """The extracted row count does not match the count reported by the source."""


class ForeignFileError(LandingError):
    """A conflicting file from another run exists, and no archive folder is configured."""


@contextlib.contextmanager
def task_errors() -> Iterator[None]:
    """Unwrap ``LandingError`` subclasses raised in Spark tasks and re-raise them with their original type."""
    try:
        yield
    except PythonException as exc:
        for error_cls in LandingError.__subclasses__():
            if match := re.search(
                rf"^\s*{re.escape(__name__)}\.{error_cls.__name__}: (.*)",
                str(exc),
                re.MULTILINE,
            ):
                raise error_cls(match[1]) from exc
        raise


def format_error(error: BaseException) -> str:
    """Format an exception for the run log as ``ErrorClass: text``."""
    return f"{type(error).__name__}: {error}"
