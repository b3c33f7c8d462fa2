"""Kd and roughness variants, the turbidity experiment, provenance and the
per-beam function runner, against brute-force computations."""

import math

import numpy as np
import pyarrow as pa
import pytest

from shoal.operators import apply, provenance, variants
from shoal.plans import kd_experiment
from shoal.sources.tables import read_table
from tests.conftest import duck


def _brute_variants(root):
    p = duck(root).execute(
        "SELECT DISTINCT ON (granule, beam, index_ph) granule, beam, index_ph, class_ph, x_atc, "
        "CAST(ortho_h AS DOUBLE) AS h, CAST(surface_h - ortho_h AS DOUBLE) AS depth FROM products"
    ).df()
    p["h"] = p["h"].where(np.isfinite(p["h"]))
    kd, rough = {}, {}
    for (g, b), beam in p.groupby(["granule", "beam"]):
        un = beam[(beam.class_ph == 0) & np.isfinite(beam.depth) & (beam.depth >= 0)]
        for L in variants.KD_WINDOWS:
            for lim in variants.KD_DEPTH_LIMITS:
                sub = un[np.floor(un.depth) < lim]
                for w, win in sub.groupby(np.floor(sub.x_atc / L)):
                    c = np.floor(win.depth).value_counts()
                    if len(c) >= 3:
                        slope = np.polyfit(c.index.values.astype(float), np.log(c.values), 1)[0]
                        kd[(g, b, L, lim, int(w))] = max(0.0, -slope / 2)
        su = beam[(beam.class_ph == 41) & beam.h.notna()]
        for L in variants.ROUGHNESS_WINDOWS:
            for w, win in su.groupby(np.floor(su.x_atc / L)):
                rough[(g, b, L, int(w))] = 4 * win.h.std(ddof=1) if len(win) >= 2 else None
    return p, kd, rough


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_kd_variants_match_brute_force(spark, roots, scale):
    root = roots[scale]
    p, kd, rough = _brute_variants(root)
    got = {(r.granule, r.beam, r.index_ph): r for r in variants.kd_variants(spark, root).collect()}
    assert len(got) == len(p)
    for row in p.itertuples():
        r = got[(row.granule, row.beam, row.index_ph)]
        assert len(r.kd_variants) == 15 and len(r.roughness_variants) == 4
        i = 0
        for L in variants.KD_WINDOWS:
            for lim in variants.KD_DEPTH_LIMITS:
                want = kd.get((row.granule, row.beam, L, lim, math.floor(row.x_atc / L)))
                have = r.kd_variants[i]
                assert (want is None and have is None) or abs(want - have) < 1e-9, (L, lim)
                i += 1
        for j, L in enumerate(variants.ROUGHNESS_WINDOWS):
            want = rough.get((row.granule, row.beam, L, math.floor(row.x_atc / L)))
            have = r.roughness_variants[j]
            if want is None or (isinstance(want, float) and math.isnan(want)):
                assert have is None
            else:
                assert abs(want - have) < 1e-9


def test_kd_experiment_keeps_masked_photons(spark, roots):
    root = roots["sf0.01"]
    got = kd_experiment.kd_experiment(spark, root)
    want = duck(root).execute("""
        SELECT count(*) FROM (SELECT DISTINCT ON (granule, beam, index_ph) * FROM photons) p
        WHERE isfinite(geoid_corr_h)
          AND (CAST(floor((lat_ph + 90) * 24) AS INT), CAST(floor((lon_ph + 180) * 24) AS INT))
              IN (SELECT DISTINCT (cell_y, cell_x) FROM kd_raster)""").fetchone()[0]
    rows = got.collect()
    assert len(rows) == want
    assert len({(r.granule, r.beam, r.index_ph) for r in rows}) == want
    assert all(len(r.kd_variants) == 15 and len(r.roughness_variants) == 4 for r in rows)
    with_wind = [r for r in rows if r.met_u10m is not None and r.met_v10m is not None]
    assert all(abs(r.wind_speed - math.hypot(r.met_u10m, r.met_v10m)) < 1e-5 for r in with_wind)


def test_provenance_repeats_on_rerun(spark, roots):
    root = roots["sf0.01"]
    a = {r.granule: r for r in provenance.provenance(spark, root).collect()}
    b = {r.granule: r for r in provenance.provenance(spark, root).collect()}
    assert a and a == b
    r = next(iter(a.values()))
    assert r.release == "03" and r.version_id == "003"
    assert r.product.endswith("_003_01.h5") and r.file_name == r.product
    parts = r.uuid.split("-")
    assert [len(x) for x in parts] == [8, 4, 4, 4, 12] and parts[2][0] == "5"
    assert len({x.uuid for x in a.values()}) == len(a)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trailing_mean_matches_pandas(spark, roots, scale):
    root = roots[scale]
    got = apply.trailing_mean(spark, root, window=7).toPandas()
    p = duck(root).execute(
        "SELECT DISTINCT ON (granule, beam, index_ph) granule, beam, index_ph, "
        "CAST(geoid_corr_h AS DOUBLE) AS h FROM photons").df()
    p["h"] = p["h"].where(np.isfinite(p["h"]))
    p = p.sort_values(["granule", "beam", "index_ph"])
    p["want"] = p.groupby(["granule", "beam"])["h"].transform(
        lambda s: s.rolling(7, min_periods=1).mean())
    m = p.merge(got, on=["granule", "beam", "index_ph"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert m["error"].isna().all()
    both = m["want"].notna() | m["mean_h"].notna()
    assert np.allclose(m.loc[both, "want"], m.loc[both, "mean_h"], rtol=1e-9, atol=1e-9)


def test_failing_beam_is_isolated(spark, roots):
    root = roots["sf0.01"]
    photons = read_table(spark, root, "photons")
    first = photons.select("granule", "beam").distinct().orderBy("granule", "beam").first()
    inner = apply.trailing_mean_height(5)

    def flaky(key, batches):
        if key == (first.granule, first.beam):
            raise RuntimeError("made-up failure for the test")
        yield from inner(key, batches)

    out = apply.per_beam_apply(photons, flaky, "index_ph int, mean_h double",
                               columns=["geoid_corr_h"]).toPandas()
    n = duck(root).execute(
        "SELECT count(*) FROM (SELECT DISTINCT granule, beam, index_ph FROM photons)").fetchone()[0]
    assert len(out) == n
    bad = (out.granule == first.granule) & (out.beam == first.beam)
    assert out.loc[bad, "error"].str.contains("made-up failure").all()
    assert out.loc[bad, "mean_h"].isna().all()
    assert out.loc[~bad, "error"].isna().all()
    assert out.loc[~bad, "mean_h"].notna().any()


def test_a_long_beam_runs_in_several_tasks_with_the_same_result(spark, roots):
    photons = read_table(spark, roots["sf0.01"], "photons")

    def around(key, batches):
        # Highest and lowest of a photon, three before it and two after it; the number of photons seen.
        rows = [(i, h) for b in batches for i, h in zip(b["index_ph"].to_pylist(), b["ellipse_h"].to_pylist())]
        near = [[h for _, h in rows[max(0, k - 3):k + 3]] for k in range(len(rows))]
        yield pa.RecordBatch.from_pydict({"index_ph": pa.array([i for i, _ in rows], pa.int32()), "high": [
            max(n) for n in near], "low": [min(n) for n in near], "seen": [len(rows)] * len(rows)})

    schema = "index_ph int, high double, low double, seen long"
    whole, cut = (apply.per_beam_apply(photons, around, schema, ["ellipse_h"], **more).toPandas().sort_values(
        ["granule", "beam", "index_ph"]).reset_index(drop=True) for more in ({}, {"looks": (3, 2), "length": 50}))
    assert whole.error.isna().all() and cut.error.isna().all()
    assert whole.drop(columns="seen").equals(cut.drop(columns="seen"))
    assert whole.seen.max() > 1000 and cut.seen.max() <= 55
