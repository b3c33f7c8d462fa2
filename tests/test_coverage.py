"""Coverage, sea-floor change and turbidity scores against SQL over the same tables."""

import pytest
from pyspark.sql import functions as F

from shoal.operators import coverage, turbidity_check
from shoal.sources.tables import read_table
from tests.conftest import assert_same

CASES = [
    (coverage.coverage_gaps, coverage.COVERAGE_GAPS_SQL, ["cell_y", "cell_x"]),
    (coverage.seabed_change, coverage.SEABED_CHANGE_SQL, ["cell_y", "cell_x"]),
    (turbidity_check.kd_validation, turbidity_check.KD_VALIDATION_SQL, ["window_length", "depth_limit"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, roots, scale, fn, sql, key):
    assert_same(fn(spark, roots[scale]), sql, roots[scale], key)


def test_a_floor_that_rises_steadily(spark, roots):
    products = read_table(spark, roots["sf0.01"], "products").where("release = '001'").limit(4)
    # Made-up passes a year apart, over one cell whose floor rises by 0.5 m a year.
    rows = products.withColumn("k", F.monotonically_increasing_id()).coalesce(1)
    day = F.date_format(F.date_add(F.lit("2020-01-01").cast("date"), (F.col("k") * 1461).cast("int")), "yyyyMMdd")
    rows = rows.withColumns({
        "granule": F.concat(F.lit("ATL24_"), day, F.lit("000000_00010107_006_01_001_01.h5")), "lat_ph": F.lit(1.0),
        "lon_ph": F.lit(2.0), "class_ph": F.lit(40).cast("tinyint"), "ortho_h": (F.col("k") * 2).cast("float")})
    got = coverage.floor_change(rows.select(products.columns)).collect()
    assert [(r.passes, r.mean_height, round(r.change_per_year, 6)) for r in got] == [(4, 3.0, 0.5)]
