"""IP text to integer address, as a Column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudlens.functions.parse import parse_decimal
from fraudlens.functions.text import strip_ws

# One dotted part: optionally signed digits with optional surrounding spaces.
_OCTET = r"\s*[+-]?\d+\s*"
_DOTTED_QUAD = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ip_to_int(ip_text: Column) -> Column:
    """Integer address of an IP written as a float-like number or a dotted quad.

    A finite decimal number is truncated toward zero ('16777217.5' gives 16777217).
    Otherwise four dot-separated integers a.b.c.d give a*2^24 + b*2^16 + c*2^8 + d,
    with no range check on the parts. Anything else, or null, gives null.
    """
    text = strip_ws(ip_text)
    as_number = parse_decimal(text).try_cast("bigint")
    parts = F.split(text, r"\.")
    octet = [F.regexp_replace(parts.getItem(i), r"\s", "").try_cast("bigint") for i in range(4)]
    weighted = [F.try_multiply(o, F.lit(w)) for o, w in zip(octet, (16777216, 65536, 256, 1))]
    as_quad = F.try_add(F.try_add(weighted[0], weighted[1]), F.try_add(weighted[2], weighted[3]))
    return F.coalesce(as_number, F.when(text.rlike(_DOTTED_QUAD), as_quad))
