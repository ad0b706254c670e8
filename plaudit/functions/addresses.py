"""Conversion of IPv4 addresses to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32
MAX_ADDRESS = 2**ADDRESS_BITS - 1

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4_PATTERN = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def ipv4_number(text: Column) -> Column:
    """Convert a dotted-decimal IPv4 address to a long.

    Any other input, including IPv6 and whitespace-padded addresses, yields null.
    """
    ip_number = F.aggregate(
        F.split(text, r"\."),
        F.lit(0).cast("long"),
        lambda acc, octet: acc * 256 + octet.cast("long"),
    )
    return F.when(text.rlike(_IPV4_PATTERN), ip_number)
