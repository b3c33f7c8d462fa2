"""Campaign status, archive handover and beam consistency against SQL over the same tables."""

import tempfile

import pytest

from shoal.operators import campaign
from shoal.plans import handover
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_campaign_status(spark, roots, scale):
    root = roots["sf0.01"].replace("sf0.01", scale)
    assert_same(campaign.campaign_status(spark, root), campaign.CAMPAIGN_STATUS_SQL, root, ["granule"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_depth_consistency(spark, roots, scale):
    root = roots["sf0.01"].replace("sf0.01", scale)
    assert_same(campaign.depth_consistency(spark, root), campaign.DEPTH_CONSISTENCY_SQL, root,
                ["granule", "beam"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_archive_handover(spark, roots, scale):
    root, out = roots["sf0.01"].replace("sf0.01", scale), tempfile.mkdtemp(prefix="shoal-handover-")
    ready = handover.archive_handover(spark, root, out)
    rows = [(r.stem, r.product, [tuple(f) for f in r.files]) for r in ready.collect()]
    con = duck(root)
    con.execute(f"CREATE OR REPLACE VIEW staged_files AS FROM '{root}/staged_files.parquet'")
    want = con.execute(handover.ARCHIVE_HANDOVER_SQL).fetchall()
    assert rows and sorted(rows) == sorted((s, p, [tuple(f.values()) for f in files]) for s, p, files in want)
    assert spark.read.text(f"{out}/notices").count() == len(rows)
    assert spark.read.parquet(f"{out}/held_back").where("reason is null").count() == 0
