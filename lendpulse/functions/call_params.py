"""Parse call parameters, which the phone system serializes as `name=value:name=value`."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    split,
    substring_index,
    when,
)


def fields(params: Column) -> Column:
    """Split `params` into an ordered array of fields, including empty ones."""
    return split(params, ":")


def field_name(field: Column) -> Column:
    """Return the text before the first `=`, or an empty string if there is no `=`."""
    return when(field.contains("="), substring_index(field, "=", 1)).otherwise("")


def field_value(field: Column) -> Column:
    """Return the text after the last `=`, or the whole field if there is no `=`."""
    return substring_index(field, "=", -1)


def get_value_by_position(params: Column, position: int) -> Column:
    """Return the field value at the 1-based `position`, or the last value if there are fewer fields."""
    leading_fields = substring_index(params, ":", position)
    return field_value(substring_index(leading_fields, ":", -1))


def get_value_by_name(params: Column, name: str) -> Column:
    """Return the text after `name=` in the first field with that prefix, or null if it is missing or empty."""
    return nullif(
        regexp_extract(params, f"(?:^|:){re.escape(name)}=([^:]*)", 1), lit("")
    )
