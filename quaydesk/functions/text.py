"""Whitespace trimming and key normalization for folders, shipments and senders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode property White_Space.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` only strips spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_if_null(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def folder_key(name: Column | str) -> Column:
    """Build a join key from a folder name by trimming and lowercasing it."""
    return F.lower(trim_whitespace(name))


def entity_key(entity_id: Column | str) -> Column:
    """Build a join key from a shipment ID by uppercasing it. Whitespace is significant."""
    return F.upper(entity_id)


def normalize_address(address: Column | str) -> Column:
    """Lowercase an email address for case-insensitive matching."""
    return F.lower(address)
