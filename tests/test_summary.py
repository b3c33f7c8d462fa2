"""Product summaries against DuckDB oracles and brute-force checks."""

import pytest

from shoal.operators import summary
from shoal.plans import overview
from shoal.sources.tables import read_table
from tests.conftest import assert_same, duck

CASES = [
    (summary.photon_depth, summary.PHOTON_DEPTH_SQL, ["granule", "beam", "index_ph"]),
    (summary.uncertainty_range, summary.UNCERTAINTY_RANGE_SQL, ["granule", "beam"]),
    (summary.bathymetry_grid, summary.BATHYMETRY_GRID_SQL, ["cell_y", "cell_x"]),
    (summary.seasonal_depth_summary, summary.SEASONAL_DEPTH_SUMMARY_SQL, ["region", "season"]),
    (summary.night_day_summary, summary.NIGHT_DAY_SUMMARY_SQL, ["region", "night_flag"]),
    (summary.segment_depth_profile, summary.SEGMENT_DEPTH_PROFILE_SQL,
     ["granule", "beam", "index_seg"]),
    (summary.class_transitions, summary.CLASS_TRANSITIONS_SQL, ["old_class", "new_class"]),
    (summary.depth_histogram, summary.DEPTH_HISTOGRAM_SQL, ["granule", "beam", "bin"]),
    (summary.uncertainty_by_depth, summary.UNCERTAINTY_BY_DEPTH_SQL, ["depth_bin"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, roots, scale, fn, sql, key):
    assert_same(fn(spark, roots[scale]), sql, roots[scale], key, rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_beam_statistics(spark, roots, scale):
    root = roots[scale]
    df = summary.summarize(read_table(spark, root, "products"), read_table(spark, root, "granules"))
    assert_same(df, summary.SUMMARIZE_COLLECTION_SQL,
                root, ["granule", "beam"], rel=1e-9, abs_=1e-9)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_ranges_within_rank_error(spark, roots, scale):
    root = roots[scale]
    got = {(r.granule, r.beam): r for r in overview.uncertainty_range_approx(spark, root).collect()}
    con = duck(root)
    rows = con.execute("""
        SELECT granule, beam, list_sort(list(v)) FROM (
          SELECT DISTINCT ON (granule, beam, index_ph) granule, beam,
                 CASE WHEN isfinite(sigma_tvu) THEN CAST(sigma_tvu AS DOUBLE) END AS v FROM products)
        WHERE v IS NOT NULL GROUP BY granule, beam""").fetchall()
    for g, b, vals in rows:
        r = got[(g, b)]
        n = len(vals)
        assert r.n == n
        for p, value in [(0.01, r.p01), (0.99, r.p99)]:
            ranks = [i for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1e-9


def test_histogram_edges(spark):
    rows = [("ATL24_20190105000000_00010107_006_01_001_01.h5", "gt1l", i, 40, float(s), 0.0)
            for i, s in enumerate([-0.1, 0.0, 49.5, 50.0, 50.1])]
    schema = "granule string, beam string, index_ph int, class_ph tinyint, surface_h float, ortho_h float"
    df = spark.createDataFrame([(g, b, i, c, s, o) for g, b, i, c, s, o in rows], schema)
    r = summary.beam_statistics(df).collect()[0]
    assert r.histogram[0] == 1 and r.histogram[49] == 2 and sum(r.histogram) == 3
    assert r.bathy_above_sea_surface == 1 and r.bathy_below_sensor_depth == 1
    one = summary.beam_statistics(df.where("index_ph = 1")).collect()[0]
    assert one.bathy_std_depth is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_histogram_and_out_of_range_cover_bathymetry(spark, roots, scale):
    root = roots[scale]
    products = read_table(spark, root, "products")
    rows = summary.summarize(products, read_table(spark, root, "granules")).collect()
    depths = duck(root).execute("""
        SELECT granule, beam, count(*) FROM (SELECT DISTINCT ON (granule, beam, index_ph) * FROM products)
        WHERE class_ph = 40 AND isfinite(surface_h - ortho_h) GROUP BY ALL""").fetchall()
    with_depth = {(g, b): n for g, b, n in depths}
    for r in rows:
        total = sum(r.histogram) + r.bathy_above_sea_surface + r.bathy_below_sensor_depth
        assert total == with_depth.get((r.granule, r.beam), 0)
