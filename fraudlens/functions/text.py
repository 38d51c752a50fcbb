"""String column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of Unicode white space: spaces, tabs, line breaks, no-break and em spaces.
_WS = r"\p{IsWhite_Space}"
_EDGE_WS = rf"^{_WS}+|{_WS}+$"

# Texts that mean "missing" in raw uploads, compared after stripping.
MISSING_TOKENS = ["", "NA", "na", "N/A", "null", "None", "NaN"]


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null, inner text is kept."""
    return F.regexp_replace(col, _EDGE_WS, "")


def is_missing_token(stripped: Column) -> Column:
    """True when a stripped text is null or one of the missing-value spellings."""
    return stripped.isNull() | stripped.isin(*MISSING_TOKENS)
