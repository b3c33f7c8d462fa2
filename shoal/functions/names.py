"""Granule and product names.

Input granules are named ``ATL03_YYYYMMDDhhmmss_RRRRCCNN_006_01.h5`` (time,
reference ground track, cycle, region, input release and version).  Products
append ``_RRR_VV`` (product release and version) to the input name with
``ATL03`` swapped for ``ATL24``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoal.functions.common import col, digits, replace_first, strip_suffix

# Reference ground tracks per 91-day cycle.
TRACKS_PER_CYCLE = 1387

# Length of the input-granule part of a product name, without '.h5'.
SOURCE_LENGTH = 36


def acquired_date(name: str | Column) -> Column:
    """Acquisition date from characters 7-14; null when not a valid date."""
    name = col(name)
    y, m, d = digits(F.substring(name, 7, 4), 4), digits(F.substring(name, 11, 2), 2), \
        digits(F.substring(name, 13, 2), 2)
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    return F.when(y.isNotNull() & m.isNotNull() & d.isNotNull(),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"))


def month(name: str | Column) -> Column:
    return digits(F.substring(col(name), 11, 2), 2)


def rgt(name: str | Column) -> Column:
    return digits(F.substring(col(name), 22, 4), 4)


def cycle(name: str | Column) -> Column:
    return digits(F.substring(col(name), 26, 2), 2)


def region(name: str | Column) -> Column:
    return digits(F.substring(col(name), 28, 2), 2)


def input_release(name: str | Column) -> Column:
    return F.substring(col(name), 31, 3)


def orbit(cycle_col: Column, rgt_col: Column) -> Column:
    """Orbit number counted from the first cycle."""
    return (cycle_col - 1) * TRACKS_PER_CYCLE + rgt_col


def season(month_col: Column, region_col: Column) -> Column:
    """Season in the granule's own hemisphere: 0 winter, 1 spring, 2 summer, 3 autumn.

    Regions below 8 lie in the northern hemisphere; the others are shifted by
    two quarters.
    """
    q = F.floor((month_col - 1) / 3).cast("int")
    return F.when(region_col < 8, q).otherwise(F.pmod(q + 2, F.lit(4))).cast("int")


def product_stem(name: str | Column, release: int = 1, version: int = 1) -> Column:
    """Product name without extension for an input granule name."""
    name = col(name)
    return F.concat(replace_first(strip_suffix(name, ".h5"), "ATL03", "ATL24"),
                    F.lit(f"_{release:03d}_{version:02d}"))


def product_name(name: str | Column, release: int = 1, version: int = 1) -> Column:
    return F.concat(product_stem(name, release, version), F.lit(".h5"))


def product_source(product: str | Column) -> Column:
    """Input granule name of a product: its first 36 characters, as ATL03, plus '.h5'."""
    return F.concat(F.replace(F.substring(col(product), 1, SOURCE_LENGTH), F.lit("ATL24"),
                              F.lit("ATL03")), F.lit(".h5"))


def product_key(product: str | Column) -> Column:
    """Release-independent key of a product: its first 36 characters."""
    return F.substring(col(product), 1, SOURCE_LENGTH)


def release_of(product: str | Column) -> Column:
    """Product release, the three digits after the source part."""
    return F.substring(col(product), SOURCE_LENGTH + 2, 3)


def rename_release(product: str | Column, old: str, new: str) -> Column:
    """Swap a trailing ``_{old}_01.h5`` release tag for ``_{new}_01.h5``."""
    product = col(product)
    return F.regexp_replace(product, f"_{old}_01\\.h5$", f"_{new}_01.h5")
