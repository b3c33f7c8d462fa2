"""Per-photon column expressions: times, flags, depth and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.common import col, nan_to_null

# 2018-01-01T00:00:00Z in Unix seconds; product times count from it with the
# 18 leap seconds of that date folded in.
PRODUCT_EPOCH_UNIX = 1514764800
# 1980-01-06T00:00:00Z in Unix seconds, the GPS epoch, and the GPS-UTC offset.
GPS_EPOCH_UNIX = 315964800
GPS_LEAP_SECONDS = 18
# Processing-flag bit of photons taken with the sun below 5 degrees.
NIGHT_MASK = 16
# Raster and mask cells per degree.
CELLS_PER_DEGREE = 24


def delta_time(time_ns: str | Column = "time_ns") -> Column:
    """Seconds since 2018-01-01; the epoch is removed in integers first."""
    return (col(time_ns) - F.lit(PRODUCT_EPOCH_UNIX * 1_000_000_000)).cast("double") / 1e9


def gps_seconds(time_ns: str | Column = "time_ns") -> Column:
    return (col(time_ns) - F.lit(GPS_EPOCH_UNIX * 1_000_000_000)).cast("double") / 1e9 \
        + GPS_LEAP_SECONDS


def time_ns_of_delta(delta: str | Column = "delta_time") -> Column:
    """UTC timestamp of a product delta time."""
    return F.timestamp_seconds(col(delta) + F.lit(PRODUCT_EPOCH_UNIX))


def night_flag(flags: str | Column = "processing_flags", mask: int = NIGHT_MASK) -> Column:
    return F.when((col(flags).bitwiseAND(F.lit(mask))) != 0, 1).otherwise(0).cast("tinyint")


def depth(surface: str | Column = "surface_h", ortho: str | Column = "ortho_h") -> Column:
    """Depth below the sea surface in float, positive under water; NaN becomes null."""
    return nan_to_null(col(surface).cast("float") - col(ortho).cast("float"))


def cell_y(lat: str | Column = "lat_ph") -> Column:
    return F.floor((col(lat) + 90.0) * CELLS_PER_DEGREE).cast("int")


def cell_x(lon: str | Column = "lon_ph") -> Column:
    return F.floor((col(lon) + 180.0) * CELLS_PER_DEGREE).cast("int")


NS_PER_DAY = 86_400 * 1_000_000_000
MICROS_PER_DAY = 86_400 * 1_000_000


def floor_div(c: Column, d: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    return F.call_function("div", c - F.pmod(c, F.lit(d)), F.lit(d))


def utc_date_of_ns(time_ns: str | Column = "time_ns") -> Column:
    """UTC calendar date of a Unix nanosecond time, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(col(time_ns).cast("long"), NS_PER_DAY).cast("int"))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col(ts)), MICROS_PER_DAY).cast("int"))


def utc_iso(ts: str | Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` text of a timestamp in UTC, whatever the
    session time zone."""
    us = F.unix_micros(col(ts))
    days = floor_div(us, MICROS_PER_DAY)
    rem = us - days * MICROS_PER_DAY
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd"),
        F.call_function("div", rem, F.lit(3_600_000_000)),
        F.call_function("div", F.pmod(rem, F.lit(3_600_000_000)), F.lit(60_000_000)),
        F.call_function("div", F.pmod(rem, F.lit(60_000_000)), F.lit(1_000_000)),
        F.pmod(rem, F.lit(1_000_000)))
