"""Text normalisation."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    lit,
    nullif,
    translate,
    trim,
    try_element_at,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def trim_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces and convert empty strings to null."""
    return nullif(trim(text), lit(""))


def canonical_spelling(text: Column, spellings: Iterable[str]) -> Column:
    """Return the spelling that matches trimmed ``text``, ignoring ASCII case, or null if none matches."""
    entries = [
        part
        for spelling in map(lit, spellings)
        for part in (ascii_lower(spelling), spelling)
    ]
    return try_element_at(create_map(*entries), ascii_lower(trim(text)))
