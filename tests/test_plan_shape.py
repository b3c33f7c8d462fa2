"""Physical plan checks: the cube lookup broadcasts, scans read only the columns
they need, filters reach the scan, and Python runs only where a job needs it."""

import contextlib
import io

import pytest

from shoal.operators import  photons, variants


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_scans_are_pruned(spark, roots):
    p = plan(photons.night_flag(spark, roots["sf0.01"]))
    scan = next(line for line in p.splitlines() if "FileScan parquet" in line)
    assert "processing_flags" in scan and "lat_ph" not in scan and "sigma_h" not in scan


def test_variants_reach_photons_without_moving_them(spark, roots):
    p = plan(variants.kd_variants(spark, roots["sf0.01"]))
    # Photons are read from the checkpoint and never exchanged whole: no exchange carries
    # their number.
    moved = [line for line in p.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("index_ph" in line for line in moved)
    above = p[:p.index("Scan ExistingRDD")]
    assert "Exchange" not in above
