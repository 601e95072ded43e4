"""Expressions for Base64-encoded camera snapshots."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, octet_length, when

from waylake.functions.columns import ColumnOrName, column

_BASE64 = r"\A[A-Za-z0-9+/]++={0,2}\z"


def is_valid_base64(snapshot: ColumnOrName) -> Column:
    """Return true for a non-empty, correctly padded Base64 string."""
    return (octet_length(snapshot) % 4 == 0) & column(snapshot).rlike(_BASE64)


def decoded_size_bytes(snapshot: ColumnOrName) -> Column:
    """Return the image size in bytes of a valid Base64 snapshot, without decoding it."""
    encoded = column(snapshot)
    padding = (
        when(encoded.endswith("=="), 2).when(encoded.endswith("="), 1).otherwise(0)
    )
    return floor(octet_length(encoded) / 4) * 3 - padding
