"""IPv4 text validation and arithmetic as column expressions (IPv4 only).

An address is valid when it is exactly four decimal parts 0-255 joined by dots, with no white
space, sign or leading zero (a lone ``0`` is fine).  Valid addresses become unsigned 32-bit
values held in a bigint; CIDR text ``a.b.c.d/p`` becomes ``(net, prefix, lo, hi)`` with host
bits ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
FULL_MASK = 0xFFFFFFFF


def is_valid_ipv4(text: Column) -> Column:
    """True for a valid dotted-quad address, false otherwise (including null)."""
    return F.coalesce(text.rlike(IPV4_PATTERN), F.lit(False))


def ipv4_to_long(text: Column) -> Column:
    """The address as a bigint in [0, 2^32), or null when the text is not a valid address."""
    parts = F.split(text, r"\.")
    value = (
        F.shiftleft(F.element_at(parts, 1).cast("bigint"), 24)
        + F.shiftleft(F.element_at(parts, 2).cast("bigint"), 16)
        + F.shiftleft(F.element_at(parts, 3).cast("bigint"), 8)
        + F.element_at(parts, 4).cast("bigint")
    )
    return F.when(is_valid_ipv4(text), value)


def long_to_ipv4(value: Column) -> Column:
    """The dotted-quad text of an address held in a bigint."""
    return F.concat_ws(".", *[F.shiftright(value, shift).bitwiseAND(F.lit(255)).cast("string") for shift in (24, 16, 8, 0)])


def prefix_mask(prefix: Column) -> Column:
    """The network mask of a prefix length as a bigint (0 for /0)."""
    return F.when(prefix == 0, F.lit(0)).otherwise(
        F.call_function("shiftleft", F.lit(FULL_MASK).cast("bigint"), 32 - prefix).bitwiseAND(F.lit(FULL_MASK)))


def parse_cidr(text: Column) -> Column:
    """``struct(net, prefix, lo, hi)`` for CIDR text, null when malformed."""
    addr = F.substring_index(text, "/", 1)
    prefix = F.when(text.rlike(r"^[^/]+/([0-9]|[12][0-9]|3[0-2])\z"),
                    F.substring_index(text, "/", -1).cast("int"))
    ip = ipv4_to_long(addr)
    mask = prefix_mask(prefix)
    net = ip.bitwiseAND(mask)
    hi = net.bitwiseOR(F.lit(FULL_MASK).cast("bigint") - mask)
    return F.when(ip.isNotNull() & prefix.isNotNull(),
                  F.struct(net.alias("net"), prefix.alias("prefix"), net.alias("lo"), hi.alias("hi")))
