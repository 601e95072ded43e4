"""Deterministic identifiers that are stable across task retries and job reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    md5,
    overlay,
    substring,
)

from waylake.functions.columns import ColumnOrName, column

# Overlays that format 32 hex digits as a name-based (version 3) UUID, applied right to left.
# Each is (position, replacement text, number of digits replaced).
_UUID_EDITS = ((21, "-", 0), (17, "-a", 1), (13, "-3", 1), (9, "-", 0))
_UUID_LENGTH = 36


def name_based_uuid(namespace: str, *key_columns: ColumnOrName) -> Column:
    """Build a deterministic UUID from ``namespace`` and the values of ``key_columns``."""
    key_strings = [coalesce(column(key).cast("string"), lit("")) for key in key_columns]
    uuid = md5(concat_ws("|", lit(namespace), *key_strings))
    for position, replacement, replace_length in _UUID_EDITS:
        uuid = overlay(uuid, lit(replacement), position, replace_length)
    return uuid


def sibling_uuid(uuid: ColumnOrName, last_digit: int) -> Column:
    """Derive one of 16 related UUIDs by replacing the last hex digit, avoiding another hash."""
    return concat(substring(uuid, 1, _UUID_LENGTH - 1), lit(f"{last_digit:x}"))
