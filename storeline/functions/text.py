"""String and array helpers shared by the metadata jobs."""

import re
import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_sql_literal(text: str) -> str:
    """Quote a string as a SQL literal, also escaping ``$`` so Spark won't substitute ``${...}``."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def is_in_sql(value: str, candidates: Collection[str]) -> str:
    """Return a SQL ``IN`` predicate over the given strings, or ``false`` if there are none."""
    return (
        f"({value} IN ({', '.join(map(quote_sql_literal, candidates))}))"
        if candidates
        else "false"
    )


def first_non_empty(*columns: str) -> Column:
    """Return the first value that is neither null nor an empty string."""
    nullif_exprs = ", ".join(f"nullif({column}, '')" for column in columns)
    return F.expr(f"coalesce({nullif_exprs})")


def map_value(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a value in a small constant mapping; null if the key is missing."""
    pairs = ", ".join(
        quote_sql_literal(text) for pair in mapping.items() for text in pair
    )
    return F.try_element_at(F.expr(f"map({pairs})"), value)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def compact_array(array_col: str, *required_fields: str) -> Column:
    """Drop elements that are null or have a null required field. A null array becomes empty."""
    required_values = ["item", *[f"item.{field}" for field in required_fields]]
    is_valid = " AND ".join(f"{value} IS NOT NULL" for value in required_values)
    return F.expr(f"coalesce(filter({array_col}, item -> {is_valid}), array())")


@dataclass(frozen=True)
class NameFilter:
    """Case-insensitive allow and deny regex patterns, anchored at the start of the name."""

    allow: Sequence[str] = (".*",)
    deny: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.allow, str) or isinstance(self.deny, str):
            raise ValueError("allow and deny take lists of patterns")

    def allows(self, name: Column) -> Column:
        """Return true if the name is null, or matches an allow pattern and no deny pattern."""
        return name.isNull() | (
            _matches_any(name, self.allow) & ~_matches_any(name, self.deny)
        )


def _matches_any(name: Column, patterns: Sequence[str]) -> Column:
    matches = [name.rlike(rf"(?idu)\A(?:{pattern})") for pattern in patterns]
    return reduce(or_, matches, F.lit(False))
