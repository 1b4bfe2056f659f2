"""Parse and classify the ``ip_address`` column. Malformed input never raises an error."""

from functools import reduce
from ipaddress import IPv4Network
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_COUNTRY = "Unknown"

# Placeholder countries, indexed by the first octet modulo five when no IP range table is used.
OCTET_COUNTRIES = ("US", "GB", "IN", "DE", "CA")

# Private and loopback networks, which belong to no country.
PRIVATE_NETWORKS = ("10.0.0.0/8", "127.0.0.0/8", "172.16.0.0/12", "192.168.0.0/16")

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_DOTTED_QUAD = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"
_FIRST_OCTET_PATTERN = r"\A([0-9]{1,9})(?:\.[^.]*){3}\z"


def ip_number() -> Column:
    """Convert a dotted IPv4 address to an integer, or null if invalid. Zero-padded octets are read as decimal."""
    octets = (
        F.substring_index(F.substring_index("ip_address", ".", position), ".", -1)
        for position in (4, 3, 2, 1)
    )
    ip_int = reduce(
        add, (octet.try_cast("long") * 256**power for power, octet in enumerate(octets))
    )
    return F.when(F.col("ip_address").rlike(_DOTTED_QUAD), ip_int)


def is_private(ip_int: Column) -> Column:
    networks = map(IPv4Network, PRIVATE_NETWORKS)
    return reduce(
        or_, (ip_int.between(int(network[0]), int(network[-1])) for network in networks)
    )


def address_class(ip_int: Column) -> Column:
    """Classify the address as 'missing', 'unparsed', 'private' or 'public', given the result of ``ip_number``."""
    return (
        F.when(F.coalesce("ip_address", F.lit("")) == "", "missing")
        .when(ip_int.isNull(), "unparsed")
        .when(is_private(ip_int), "private")
        .otherwise("public")
    )


def parse_first_octet() -> Column:
    """Parse the first of four dot-separated parts as an integer, or return null. The rest are not validated."""
    return F.regexp_extract("ip_address", _FIRST_OCTET_PATTERN, 1).try_cast("int")


def country_from_first_octet() -> Column:
    """Derive a placeholder country from the first octet alone, without a lookup table."""
    country = F.get(
        F.lit(list(OCTET_COUNTRIES)), parse_first_octet() % len(OCTET_COUNTRIES)
    )
    return F.coalesce(country, F.lit(UNKNOWN_COUNTRY))
