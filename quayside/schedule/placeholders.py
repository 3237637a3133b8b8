"""Date placeholders such as ``{{ pos_dt }}`` in queries, names and paths."""

import re
from dataclasses import dataclass
from datetime import date

from quayside import storage
from quayside.errors import ConfigError

_PLACEHOLDER = re.compile(r"\{\{\s*([\w.]+)\s*\}\}")


def date_context(pos_dt: date) -> dict[str, str]:
    """Return the value of each placeholder; ``ptn_yyyy_be`` is the Buddhist Era year."""
    year, month, day = pos_dt.isoformat().split("-")
    return {
        "pos_dt": pos_dt.isoformat(),
        "ptn_yyyy": year,
        "ptn_mm": month,
        "ptn_dd": day,
        "ptn_qtr": f"{(pos_dt.month + 2) // 3:02}",
        "ptn_yyyy_be": str(pos_dt.year + 543),
    }


def fill_placeholders(template: str, pos_dt: date) -> str:
    """Render a template for a business date. Values contain only digits and dashes, so they cannot inject SQL."""
    context = date_context(pos_dt)
    if unknown := set(_PLACEHOLDER.findall(template)) - context.keys():
        raise ConfigError(f"unknown placeholders: {', '.join(sorted(unknown))}")
    return _PLACEHOLDER.sub(lambda match: context[match[1]], template)


@dataclass(frozen=True)
class DatedQuery:
    """A query template with date placeholders, provided either inline or as a file."""

    text: str | None = None
    file: str | None = None

    def __post_init__(self):
        if bool(self.text) == bool(self.file):
            raise ConfigError("give exactly one of an inline query and a query file")

    def bind(self, pos_dt: date) -> str:
        return fill_placeholders(
            self.text or storage.read_resource(self.file).decode(), pos_dt
        )
