"""Node ids: 48-bit MAC addresses packed big-endian into a BIGINT.

``format_node_id`` prints the low 48 bits as six lower-case two-digit hex octets joined
by ':' (42 gives 00:00:00:00:00:2a). ``parse_mac`` accepts installer-typed text: outer
white space is stripped, octets may be upper or lower case and separated all by ':',
all by '-', or not at all; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six hex octets, separated all by ':', all by '-', or not at all.
MAC_PATTERN = (r"^([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}$"
               r"|^([0-9A-Fa-f]{2}-){5}[0-9A-Fa-f]{2}$"
               r"|^[0-9A-Fa-f]{12}$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_node_id(node_id: Column | str) -> Column:
    """Low 48 bits of the id as ``aa:bb:cc:dd:ee:ff``."""
    low48 = F.lower(F.lpad(F.hex(_col(node_id).bitwiseAND(F.lit(0xFFFFFFFFFFFF))), 12, "0"))
    return F.array_join(F.regexp_extract_all(low48, F.lit("(..)"), 1), ":")


def mac_hex(mac: Column | str) -> Column:
    """The twelve lower-case hex digits of a well-formed MAC, else null."""
    text = F.regexp_replace(_col(mac), r"^\s+|\s+$", "")
    ok = text.rlike(MAC_PATTERN)
    return F.when(ok, F.lower(F.regexp_replace(text, "[:-]", "")))


def mac_to_node_id(mac: Column | str) -> Column:
    """Pack a MAC's six octets big-endian into a BIGINT; null when it does not parse."""
    digits = mac_hex(mac)
    return F.conv(digits, 16, 10).cast("long")


def normalize_mac(mac: Column | str) -> Column:
    """Canonical lower-case ':'-separated form of a MAC; null when it does not parse."""
    digits = mac_hex(mac)
    return F.when(digits.isNotNull(),
                  F.array_join(F.regexp_extract_all(digits, F.lit("(..)"), 1), ":"))
