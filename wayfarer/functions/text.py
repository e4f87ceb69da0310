"""Text functions for tweet scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text: str | Column) -> Column:
    """Split a text at every single space, keeping empty pieces.

    ``"good  bad "`` gives ``["good", "", "bad", ""]``: no case folding,
    no punctuation stripping, and a NULL text gives NULL.
    """
    return F.split(_col(text), " ", -1)


def delimited_line(columns: list[str], sep: str) -> Column:
    """Join the string form of each column with ``sep``; NULLs become empty fields."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])
