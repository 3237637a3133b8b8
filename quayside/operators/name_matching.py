"""Joins between file names and the wildcard patterns or prefixes that match them.

Testing every file name in a folder against every rule for that folder is quadratic. Instead, each rule
is keyed by three possibly empty literals: its prefix, its suffix and its longest substring between
wildcards. Extracting substrings from each name, at the few lengths used in its folder, turns the
search into an equi-join. Only rules and names that agree on all three join keys are compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.operators.joins import fits_broadcast, salted_join

_SUBSTRING_KEYS = ["_head", "_middle", "_tail"]


def wildcard_match(name: Column, pattern: Column) -> Column:
    """Match a full name: ``*`` matches zero or more characters, ``?`` matches one, and the rest is literal."""
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0")
    regex = F.regexp_replace(F.translate(escaped, "?", "."), r"\*+", ".*")
    return F.regexp_like(name, F.concat(F.lit(r"(?s)\A"), regex, F.lit(r"\z")))


def _extract_substring_keys(names: DataFrame) -> DataFrame:
    """Add substring join keys of the lengths in ``_shape``. The middle substring may start at any position."""
    ngrams_sql = "transform(sequence(1, length(file_name)), at -> substr(file_name, at, _shape._middle))"
    return names.filter(
        "length(file_name) >= greatest(_shape._head, _shape._middle, _shape._tail)"
    ).selectExpr(
        "*",
        "left(file_name, _shape._head) AS _head",
        "right(file_name, _shape._tail) AS _tail",
        f"explode(if(_shape._middle = 0, array(''), array_distinct({ngrams_sql}))) AS _middle",
    )


def _join_on_substrings(
    names: DataFrame, rules: DataFrame, scope_col: str, *key_exprs: Column
) -> DataFrame:
    rules = pin(rules.withColumns(dict(zip(_SUBSTRING_KEYS, key_exprs))))
    key_lengths = F.struct(*(F.length(key).alias(key) for key in _SUBSTRING_KEYS))
    lengths_df = rules.select(scope_col, key_lengths.alias("_shape")).distinct()
    can_broadcast = fits_broadcast(rules)

    def join(left, right, keys):
        return (
            left.join(F.broadcast(right), keys)
            if can_broadcast
            else salted_join(left, right, keys, "inner")
        )

    keyed_df = _extract_substring_keys(join(names, lengths_df, [scope_col])).filter(
        "length(_middle) = _shape._middle"
    )
    return join(keyed_df, rules, [scope_col, *_SUBSTRING_KEYS]).drop(
        "_shape", *_SUBSTRING_KEYS
    )


def match_patterns(names: DataFrame, rules: DataFrame, scope_col: str) -> DataFrame:
    """Join each ``file_name`` to the rules with the same ``scope_col`` whose ``pattern`` matches it."""
    literals = F.split("pattern", "[*?]")
    inner_literals = F.slice(literals, 2, F.greatest(F.size(literals) - 2, F.lit(0)))
    longest = F.aggregate(
        inner_literals,
        F.lit(""),
        lambda acc, text: F.when(F.length(text) > F.length(acc), text).otherwise(acc),
    )
    candidates = _join_on_substrings(
        names, rules, scope_col, literals[0], longest, F.element_at(literals, -1)
    )
    return candidates.filter(wildcard_match(F.col("file_name"), F.col("pattern")))


def match_prefixes(names: DataFrame, rules: DataFrame, scope_col: str) -> DataFrame:
    """Join each ``file_name`` to the rules with the same ``scope_col`` whose literal ``prefix`` it starts with."""
    return _join_on_substrings(
        names, rules, scope_col, F.col("prefix"), F.lit(""), F.lit("")
    )
