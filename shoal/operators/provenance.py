"""Provenance of product granules: request parameters, software versions and a
dataset identity.

The identity (creation time, identifier, file name, version) must repeat when
a job is rerun, so the creation time is a parameter and the identifier is a
name-based UUID (version 5 layout) derived from a hash of the product name
and release, never drawn at random.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoal.functions import names
from shoal.sources.tables import read_table

DEFAULT_RELEASE = 3
DEFAULT_VERSION = 1



def software_versions(spark: SparkSession) -> dict:
    """What makes a product of this library repeatable."""
    from shoal import __version__
    from shoal.operators.classify import DEFAULT_RULE

    return {"spark": spark.version, "shoal": __version__, "classifier": "photon density rule",
            "classifier_parameters": vars(DEFAULT_RULE)}


def _uuid5_like(seed: F.Column) -> F.Column:
    """A lower-case UUID string built from the SHA-1 of ``seed`` (version 5 layout)."""
    h = F.sha1(seed)
    variant = F.lower(F.hex(F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
                            .bitwiseAND(3).bitwiseOR(8)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def provenance_rows(granules: DataFrame, request: dict, versions: dict, created_at: str,
                    release: int = DEFAULT_RELEASE, version: int = DEFAULT_VERSION) -> DataFrame:
    """One provenance row per input (ATL03) granule.

    ``release`` 3 is stored as '03' and the version ID as '003'.
    """
    product = names.product_name("granule", release, version)
    software = F.lit(json.dumps(versions, sort_keys=True))
    rel2, rel3 = f"{release:02d}", f"{release:03d}"
    atl03 = granules.where(F.col("short_name") == "ATL03").dropDuplicates(["granule"])
    return atl03.select(
        "granule", product.alias("product"),
        F.lit(json.dumps(request, sort_keys=True)).alias("request"),
        software.alias("software"),
        F.lit(rel2).alias("release"),
        F.to_timestamp(F.lit(created_at)).alias("creation_time"),
        F.date_format(F.to_timestamp(F.lit(created_at)), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        .alias("creation_date"),
        _uuid5_like(F.concat_ws("|", product, F.lit(rel3))).alias("uuid"),
        product.alias("file_name"),
        F.lit(rel3).alias("version_id"))


def provenance(spark: SparkSession, root: str, created_at: str = "2025-01-01T00:00:00",
               request: dict | None = None, versions: dict | None = None) -> DataFrame:
    """Provenance of the release 3 products of every catalog input granule."""
    from shoal.operators.classify import DEFAULT_RULE
    from shoal.operators.models import N_AIR, N_WATER
    request = request or {"release": f"{DEFAULT_RELEASE:03d}", "classifier": vars(DEFAULT_RULE),
                          "refraction": {"n_air": N_AIR, "n_water": N_WATER}}
    return provenance_rows(read_table(spark, root, "granules"), request,
                           versions or software_versions(spark), created_at)
