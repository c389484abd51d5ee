"""String helpers for emulating a case-insensitive database collation and building safe folder names."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    length,
    lit,
    map_from_arrays,
    rtrim,
    sha2,
    translate,
    try_element_at,
    url_encode,
    when,
)

_READABLE_NAME_LENGTH = 64


def is_blank(column: str) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return col(column).isNull() | (rtrim(column) == "")


def loose_form(text: Column) -> Column:
    """Trim trailing spaces and lowercase ASCII letters. Leading spaces and accented letters are preserved."""
    return translate(rtrim(text), ascii_uppercase, ascii_lowercase)


def normalize_spelling(text: Column, canonical_values: Iterable[str]) -> Column:
    """Map `text` to the canonical value with the same `loose_form`, falling back to its `loose_form`."""
    literals = [lit(value) for value in dict.fromkeys(canonical_values)]
    canonical_map = map_from_arrays(array(*map(loose_form, literals)), array(*literals))
    return coalesce(try_element_at(canonical_map, loose_form(text)), loose_form(text))


def safe_folder_name(column: str) -> Column:
    """Build a unique, filesystem-safe name by URL-encoding the value, or hashing it if the result is too long."""
    encoded = url_encode(column)
    digest = concat(lit("~"), sha2(column, 256))
    return when(length(encoded) <= _READABLE_NAME_LENGTH, encoded).otherwise(digest)
