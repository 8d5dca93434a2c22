"""Basin identifiers: folder names, padded ids and id-list lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of a USA station id; ranking exports lose its leading zeros.
USA_ID_WIDTH = 8


def pad_station_id(col: Column | str, width: int = USA_ID_WIDTH) -> Column:
    """Left-pad an id with zeros to ``width``; longer ids are kept whole (never cut)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def strip_list_line(col: Column | str) -> Column:
    """An id-list line without surrounding white space and without a ``<CCC>_`` prefix.

    Everything up to and including the first underscore is removed, so both
    ``USA_01234567`` and ``01234567`` give ``01234567``.
    """
    c = F.col(col) if isinstance(col, str) else col
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"^[^_]*_", "")
