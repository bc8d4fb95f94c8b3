"""IPv4 addresses as unsigned 32-bit keys and back.

A valid address is exactly four groups of 1-3 ASCII digits, each at most 255,
joined by '.'; nothing else (no spaces, no sign).  Anything else has no key,
so it can never be given a location.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOTTED_QUAD = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"

# One /16 block of the address space: the unit the range join buckets on.
BUCKET_BITS = 16


def ip_key(address: Column | str) -> Column:
    """Unsigned 32-bit key of a dotted IPv4 address; null when it is not valid."""
    text = F.col(address) if isinstance(address, str) else address
    parts = F.split(text, r"\.")
    octets = [F.get(parts, i).try_cast("bigint") for i in range(4)]
    in_range = octets[0] <= 255
    for octet in octets[1:]:
        in_range = in_range & (octet <= 255)
    key = (
        F.shiftleft(octets[0], 24) + F.shiftleft(octets[1], 16) + F.shiftleft(octets[2], 8) + octets[3]
    )
    return F.when(text.rlike(DOTTED_QUAD) & in_range, key)


def dotted(key: Column | str) -> Column:
    """Dotted text of an unsigned 32-bit key: four decimal octets, most significant first."""
    value = F.col(key) if isinstance(key, str) else key
    return F.concat_ws(
        ".",
        *[F.shiftright(value, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)],
    )


def ip_bucket(key: Column | str) -> Column:
    """The /16 block holding a key."""
    value = F.col(key) if isinstance(key, str) else key
    return F.shiftright(value, BUCKET_BITS)
