"""Run a user function on each whole beam of photons.

The function receives a beam as a stream of Arrow record batches in
along-track order (``index_ph`` ascending) and yields batches holding
``index_ph`` and its own output columns.  A beam is never materialised at
once: batches flow through the function, which may keep state between them
(a running window, a carry-over), so memory stays bounded by the batch size
whatever the beam size.

A function that declares how many photons it looks back and ahead doesn't need its beam
in one task.  The beam is then cut into stretches, each with copies of the photons that
the function sees beyond its ends; what it gives for the copies is dropped.

A failure is isolated to its beam: the wrapper catches the exception, and in
the result every photon of a failed beam has null outputs and the error
message, while other beams are unaffected.  The result has exactly one row
per distinct input photon, because it is the input photons left-joined to
the function's output and to the per-beam status.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.functions.common import nan_to_null
from shoal.operators.dedupe import distinct_photons, sized_broadcast
from shoal.operators.quantiles import block_ordinal
from shoal.session import cut_lineage, ship_package
from shoal.sources.tables import read_table

BEAM = ["granule", "beam"]
PART = [*BEAM, "_stretch"]
# Photons of a beam that a task gets at once, if the function allows cutting beams.
STRETCH = 250_000
PHOTON = ["granule", "beam", "index_ph"]
BeamFunction = Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _wrap(fn: BeamFunction, out_fields: list[T.StructField]):
    names = [f.name for f in out_fields]

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        granule, beam, stretch = (k.as_py() for k in key)
        n_in, n_out = 0, 0

        def counted():
            nonlocal n_in
            for b in batches:
                n_in += b.num_rows
                yield b

        error = None
        try:
            for out in fn((granule, beam), counted()):
                n_out += out.num_rows
                cols = {n: out.column(out.schema.get_field_index(n)).cast(_arrow_type(f.dataType))
                        for n, f in zip(names, out_fields)}
                yield pa.RecordBatch.from_pydict({
                    "granule": pa.array([granule] * out.num_rows, pa.string()),
                    "beam": pa.array([beam] * out.num_rows, pa.string()),
                    "_stretch": pa.array([stretch] * out.num_rows, pa.int64()), **cols, "_status": pa.nulls(out.num_rows, pa.string())})
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"[:1000]
        for b in batches:
            n_in += b.num_rows
        if error is None and n_out != n_in:
            error = f"row count: {n_out} output rows for {n_in} input rows"
        # One status row per stretch closes its output.
        yield pa.RecordBatch.from_pydict({
            "granule": pa.array([granule], pa.string()), "beam": pa.array([beam], pa.string()),
            "_stretch": pa.array([stretch], pa.int64()), **{n: pa.nulls(1, _arrow_type(f.dataType)) for n, f in zip(names, out_fields)},
            "_status": pa.array([error or "ok"], pa.string())})
    return run


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type
    return to_arrow_type(dt)


def stretches(photons: DataFrame, looks: tuple[int, int] | None, length: int) -> DataFrame:
    """Add the number of the stretch that each photon belongs to, 0 for whole beams."""
    if looks is None:
        return photons.withColumn("_stretch", F.lit(0).cast("long"))
    if max(looks) > length:
        raise ValueError("stretches must be longer than the function looks")
    place = F.col("ordinal")
    return block_ordinal(photons, BEAM, "index_ph").withColumns({
        "_stretch": F.floor(place / length), "_place": place % length}).drop("ordinal")


def with_neighbours(cut: DataFrame, looks: tuple[int, int] | None, length: int) -> DataFrame:
    """Copy photons near the ends of a stretch into the next or the previous one."""
    if looks is None:
        return cut
    before, after = looks
    own = F.col("_stretch")
    into = F.array(own, F.when(F.col("_place") >= length - before, own + 1),
                   F.when((F.col("_place") < after) & (own > 0), own - 1))
    return cut.withColumn("_stretch", F.explode(F.array_compact(into))).drop("_place")


def per_beam_apply(photons: DataFrame, fn: BeamFunction, schema: T.StructType | str,
                   columns: list[str] | None = None, looks: tuple[int, int] | None = None,
                   length: int = STRETCH) -> DataFrame:
    """Apply ``fn`` to every beam; returns photon key, ``fn``'s columns and ``error``.

    ``schema`` describes what ``fn`` yields and must include ``index_ph``;
    ``columns`` limits the input columns handed to ``fn`` (key columns are
    always passed).  ``looks`` says how many photons ``fn`` looks back and ahead;
    beams are then cut into stretches of ``length`` photons.  Without it ``fn`` gets
    each beam whole.
    """
    spark = photons.sparkSession
    ship_package(spark)
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    if "index_ph" not in schema.fieldNames():
        raise ValueError("the function's schema must include index_ph")
    outputs = [f for f in schema.fields if f.name != "index_ph"]
    out_schema = T.StructType([T.StructField("granule", T.StringType()),
                               T.StructField("beam", T.StringType()),
                               T.StructField("_stretch", T.LongType()),
                               T.StructField("index_ph", T.IntegerType()), *outputs,
                               T.StructField("_status", T.StringType())])
    ordered_fields = [f for f in out_schema.fields if f.name not in PART + ["_status"]]
    p = distinct_photons(photons)
    if columns:
        p = p.select(*dict.fromkeys(PHOTON + columns))
    p = stretches(p, looks, length)
    if looks:
        p = cut_lineage(p)  # read twice below, and numbering photons takes shuffles
    ordered = with_neighbours(p, looks, length).repartition(*PART).sortWithinPartitions(*PART, "index_ph")
    raw = ordered.groupBy(*PART).applyInArrow(_wrap(fn, ordered_fields), out_schema)
    # Read twice below (rows and per-beam status): checkpointed so the user
    # function runs once, and a lost executor does not rerun it.
    raw = cut_lineage(raw)
    status = raw.where(F.col("_status").isNotNull()).groupBy(*BEAM).agg(
        F.min(F.when(F.col("_status") != "ok", F.col("_status"))).alias("error"))
    rows = raw.where(F.col("_status").isNull()).drop("_status")
    out = (p.select(*PHOTON, "_stretch").join(rows, [*PHOTON, "_stretch"], "left")
           .join(sized_broadcast(status), BEAM, "left"))
    failed = F.col("error").isNotNull()
    return out.select(*PHOTON, *[F.when(~failed, F.col(f.name)).alias(f.name) for f in outputs],
                      "error")


def trailing_mean_height(window: int = 31, height: str = "geoid_corr_h") -> BeamFunction:
    """A beam function: mean height of each photon and the ``window - 1`` photons
    before it along track (NaN heights skipped), carrying the tail of each
    batch into the next."""
    def fn(key, batches):
        tail_h = np.empty(0)
        tail_ok = np.empty(0)
        for b in batches:
            h = b.column(b.schema.get_field_index(height)).to_numpy(zero_copy_only=False)
            h = np.asarray(h, dtype="float64")
            ok = ~np.isnan(h)
            hh = np.concatenate([tail_h, np.where(ok, h, 0.0)])
            kk = np.concatenate([tail_ok, ok.astype("float64")])
            cs_h, cs_k = np.concatenate([[0.0], np.cumsum(hh)]), np.concatenate([[0.0], np.cumsum(kk)])
            end = np.arange(len(tail_h) + 1, len(hh) + 1)
            start = np.maximum(end - window, 0)
            s, k = cs_h[end] - cs_h[start], cs_k[end] - cs_k[start]
            mean = np.where(k > 0, s / np.where(k > 0, k, 1), np.nan)
            tail_h, tail_ok = hh[-(window - 1):] if window > 1 else hh[:0], \
                kk[-(window - 1):] if window > 1 else kk[:0]
            yield pa.RecordBatch.from_pydict({
                "index_ph": b.column(b.schema.get_field_index("index_ph")),
                "mean_h": pa.array(mean, pa.float64(), mask=np.isnan(mean))})
    return fn


def trailing_mean(spark: SparkSession, root: str, window: int = 31) -> DataFrame:
    """Trailing along-track mean height of every input photon, computed beam by beam."""
    photons = read_table(spark, root, "photons").withColumn(
        "geoid_corr_h", nan_to_null("geoid_corr_h"))
    return per_beam_apply(photons, trailing_mean_height(window), "index_ph int, mean_h double",
                          columns=["geoid_corr_h"], looks=(window - 1, 0))
