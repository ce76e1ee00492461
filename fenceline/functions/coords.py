"""Coordinate text to exact 1e-7 degree integers ("E7").

A coordinate is valid when its text, trimmed of surrounding white space, reads as
a finite decimal number in plain or exponent form whose magnitude, rounded
half-up to 7 places, is below 1000. ``decimal(10, 7)`` holds exactly that range,
so a ``try_cast`` to it does the parsing, the rounding and the range check in
one JVM expression: ``NaN``, ``Infinity``, ``1.5d``, ``0x1p3``, ``121,4521`` and
``1000`` all come out null. Casting to ``double`` would accept ``NaN`` and
``Infinity`` and would round the text twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

E7 = 10_000_000
COORD_DECIMAL = "decimal(10,7)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coordinate_decimal(text: str | Column) -> Column:
    """The coordinate as ``decimal(10,7)``, or null when the text is invalid."""
    return _col(text).cast("string").try_cast(COORD_DECIMAL)


def coordinate_e7(text: str | Column) -> Column:
    """The coordinate in 1e-7 degrees as ``bigint``, or null when invalid."""
    return (coordinate_decimal(text) * F.lit(E7)).cast("bigint")


def float_decimal(value: str | Column) -> Column:
    """A 32-bit float vertex read at its shortest printed decimal.

    A float such as 121.57877 is stored as 121.57876586914062; reading it through
    its string form keeps 121.57877, the value the fence was drawn with.
    """
    return _col(value).cast("string").try_cast(COORD_DECIMAL)


def float_e7(value: str | Column) -> Column:
    """A float vertex in 1e-7 degrees, via its shortest printed decimal."""
    return (float_decimal(value) * F.lit(E7)).cast("bigint")


def is_padded(text: str | Column) -> Column:
    """True when the text has white space at its start or end."""
    return F.coalesce(_col(text).rlike(r"^\s|\s$"), F.lit(False))


def with_point(df: DataFrame, lng: str, lat: str, x: str = "px", y: str = "py") -> DataFrame:
    """Add the point's E7 columns ``x`` and ``y``; both null unless both halves are valid."""
    lx, ly = coordinate_e7(lng), coordinate_e7(lat)
    both = lx.isNotNull() & ly.isNotNull()
    return df.withColumn(x, F.when(both, lx)).withColumn(y, F.when(both, ly))


def clean_coordinates(df: DataFrame, lng: str, lat: str) -> DataFrame:
    """Keep every row and add ``lng_e7``, ``lat_e7`` (each half on its own) and ``valid``."""
    return (df.withColumn("lng_e7", coordinate_e7(lng))
              .withColumn("lat_e7", coordinate_e7(lat))
              .withColumn("valid", F.col("lng_e7").isNotNull() & F.col("lat_e7").isNotNull()))
