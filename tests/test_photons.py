"""Photon projections, reports, footprints and the uncertainty path against oracles."""

import pytest

from shoal.operators import photons


def test_differing_repeats_are_counted(spark):
    from shoal import schemas
    from shoal.operators.photons import repeated_rows
    nan = float("nan")
    # Made-up photon rows for the test: exact copies (with NaN heights), a
    # repeat differing in one height, and a repeat with a null pointing angle.
    base = ("G.h5", "gt1l", 1, 1, 1, 1, 10, 1.0, 2.0, 3.0, 0.5, nan, 4.0, 0, 16, 1.57, 0.1, 0.2, 0.3, None)
    rows = [base, base,
            base[:3] + (2,) + base[4:], base[:3] + (2,) + base[4:11] + (7.0,) + base[12:],
            base[:3] + (3,) + base[4:], base[:3] + (3,) + base[4:15] + (None,) + base[16:]]
    df = spark.createDataFrame(rows, schemas.PHOTONS)
    r = repeated_rows(df).first()
    assert (r.rows, r.photons, r.repeated_rows, r.differing) == (6, 3, 3, 2)
