"""Scans, readers, the 8-day calendar, ledger merge, projections and beam union."""

import contextlib
import datetime as dt
import io
import os
import tempfile

from shoal import schemas
from shoal.operators import catalog, ledger
from shoal.sources import tables
from tests.conftest import duck


def test_photon_scan_prunes_and_filters(spark, roots):
    root = roots["sf0.01"]
    g = duck(root).execute("SELECT min(granule) FROM photons").fetchone()[0]
    df = tables.photon_scan(tables.read_table(spark, root, "photons"), [g], ["gt1l", "gt3r"], ["x_atc"])
    assert df.columns == ["granule", "beam", "index_ph", "x_atc"]
    want = duck(root).execute(
        f"SELECT count(*) FROM photons WHERE granule = '{g}' AND beam IN ('gt1l', 'gt3r')"
    ).fetchone()[0]
    assert df.count() == want
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "PushedFilters: [In(granule" in plan or "EqualTo(granule" in plan


def test_product_scan_keeps_classes(spark, roots):
    root = roots["odd"]
    df = tables.product_scan(spark, root, extra_columns=["ortho_h"])
    assert {r.class_ph for r in df.select("class_ph").distinct().collect()} <= {0, 40, 41}
    want = duck(root).execute("SELECT count(*) FROM products WHERE class_ph IN (0, 40, 41)")
    assert df.count() == want.fetchone()[0]


def test_manifest_text_files(spark):
    d = tempfile.mkdtemp(prefix="shoal-manifest-")
    # Made-up manifest text for the test.
    with open(os.path.join(d, "a.txt"), "w") as f:
        f.write("ATL03_x.h5\n# comment\n\n  ATL03_y.h5\t\nATL03_x.h5\n")
    lines = catalog.manifest_text_lines(spark, f"{d}/*.txt")
    got = {r.granule: (r.first_line) for r in catalog.requested_names(lines).collect()}
    assert got == {"ATL03_x.h5": 1, "ATL03_y.h5": 4}


def test_calendar_periods(spark):
    cal = catalog.eight_day_calendar(spark, 2019, 2020, "V{start}{end}.L3m_8D_KD.nc")
    rows = cal.collect()
    assert len([r for r in rows if r.year == 2019]) == 46
    last = max((r for r in rows if r.year == 2020), key=lambda r: r.period_start)
    assert last.period_start == dt.date(2020, 12, 26) and last.period_end == dt.date(2020, 12, 31)
    assert rows[0].file_name == "V20190012019008.L3m_8D_KD.nc"


def test_result_files(spark):
    d = tempfile.mkdtemp(prefix="shoal-results-")
    # Made-up result documents for the test.
    with open(os.path.join(d, "result0.json"), "w") as f:
        f.write('{"status": true, "start": 1, "stop": 4, "output": "p.h5"}')
    with open(os.path.join(d, "result1.json"), "w") as f:
        f.write('{"status": tru')
    t = dt.datetime(2025, 1, 1)
    subs = spark.createDataFrame([("s1", "b_0", 0, "ATL03_a.h5", t), ("s1", "b_0", 1, "ATL03_b.h5", t),
                                  ("s1", "b_0", 2, "ATL03_c.h5", t)], schemas.SUBMISSIONS)
    results = ledger.read_result_files(spark, d, "b_0")
    folded = ledger.fold_results(subs, results).drop("build")
    got = {r.granule: (r.status, r.duration, r.rerun) for r in folded.collect()}
    assert got == {"ATL03_a.h5": ("output", 3.0, False), "ATL03_b.h5": ("error", None, True),
                   "ATL03_c.h5": ("error", None, True)}


def test_calendar_agrees_with_granule_periods(spark, roots):
    periods = catalog.granule_periods(spark, roots["sf0.01"]).collect()
    years = {r.acquired.year for r in periods}
    cal = {(r.period_start, r.period_end, r.period_no)
           for r in catalog.eight_day_calendar(spark, min(years), max(years)).collect()}
    assert all((r.period_start, r.period_end, r.period_no) in cal for r in periods)
    assert all(r.period_start <= r.acquired <= r.period_end for r in periods)


def test_incremental_todo(spark):
    # Made-up granule names for the test.
    listed = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "granule string")
    done = spark.createDataFrame([("a",), ("b",), ("b",)], "granule string")
    errors = spark.createDataFrame([("b",)], "granule string")
    plain = {r.granule for r in catalog.incremental_todo(listed, done, errors).collect()}
    again = {r.granule for r in catalog.incremental_todo(listed, done, errors, True).collect()}
    assert plain == {"c", "d"} and again == {"b", "c", "d"}


def test_product_scan_by_release(spark, roots):
    root = roots["sf0.01"]
    df = tables.product_scan(spark, root, release="002")
    want = duck(root).execute(
        "SELECT count(*) FROM products WHERE release = '002' AND class_ph IN (0, 40, 41)")
    assert df.count() == want.fetchone()[0]
    assert {r.release for r in df.select("release").distinct().collect()} <= {"002"}
