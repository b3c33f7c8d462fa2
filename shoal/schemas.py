"""Declared schemas of every input table; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, F, B, TS, DT, BIN, BOOL = (
    T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.FloatType(),
    T.ByteType(), T.TimestampType(), T.DateType(), T.BinaryType(), T.BooleanType(),
)


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PHOTONS = struct(
    ("granule", S), ("beam", S), ("spot", I), ("index_ph", I), ("index_seg", I),
    ("segment_id", I), ("time_ns", L), ("lat_ph", D), ("lon_ph", D), ("x_atc", D),
    ("y_atc", F), ("ellipse_h", F), ("geoid_corr_h", F), ("quality_ph", I),
    ("processing_flags", L), ("ref_el", F), ("sigma_h", F), ("sigma_along", F),
    ("sigma_across", F), ("label_class", B),
)

PRODUCTS = struct(
    ("granule", S), ("beam", S), ("release", S), ("index_ph", I), ("index_seg", I),
    ("class_ph", B), ("confidence", F), ("delta_time", D), ("ellipse_h", F),
    ("lat_ph", D), ("lon_ph", D), ("night_flag", B), ("ortho_h", F), ("sigma_thu", F),
    ("sigma_tvu", F), ("surface_h", F), ("x_atc", D), ("y_atc", F), ("invalid_kd", B),
    ("invalid_wind_speed", B), ("low_confidence_flag", B), ("sensor_depth_exceeded", B),
)

GRANULES = struct(
    ("granule", S), ("short_name", S), ("cycle", I), ("rgt", I), ("region", I),
    ("start_utc", TS), ("end_utc", TS), ("sc_orient", B), ("extent", S), ("listed_at", TS),
)

COEFFICIENTS = struct(
    ("source_file", S), ("row_no", I), ("wind", I), ("jerlov_type", S),
    ("a", D), ("b", D), ("c", D),
)

KD_RASTER = struct(("period_start", DT), ("cell_y", I), ("cell_x", I), ("kd490", F))

WIND_SERIES = struct(("atl09_granule", S), ("time_ns", L), ("met_u10m", F), ("met_v10m", F))

MANIFEST_LINES = struct(("file", S), ("line_no", I), ("line", S))

OBJECTS = struct(("object_key", S), ("size_bytes", L), ("last_modified", TS), ("listed_at", TS))

SUBMISSIONS = struct(
    ("submission_id", S), ("batch", S), ("pos", I), ("granule", S), ("submitted_at", TS),
)

JOB_RESULTS = struct(("batch", S), ("pos", I), ("body", S))

JOB_STATES = struct(("job_id", S), ("submission_id", S), ("state", S), ("observed_at", TS))

RESPONSES = struct(("shard", S), ("seq", L), ("arrival", TS), ("data", BIN))

LABELLED_PHOTONS = struct(
    ("photon_id", L), ("granule", S), ("beam", S), ("spot", I), ("time_ns", L), ("lat_ph", D),
    ("lon_ph", D), ("x_atc", D), ("y_atc", F), ("ellipse_h", F), ("geoid_corr_h", F),
    ("quality_ph", I), ("label_class", B),
)

STAGED_FILES = struct(("object_key", S), ("content", BIN), ("stored_at", TS))

UNCERTAINTY_CASES = struct(
    ("case_id", L), ("angle", I), ("depth", D), ("surface_roughness", D), ("kd", D),
    ("measured_tvu", D), ("measured_thu", D),
)

TABLES = {
    "photons": PHOTONS,
    "products": PRODUCTS,
    "granules": GRANULES,
    "coefficients": COEFFICIENTS,
    "kd_raster": KD_RASTER,
    "wind_series": WIND_SERIES,
    "manifest_lines": MANIFEST_LINES,
    "objects": OBJECTS,
    "submissions": SUBMISSIONS,
    "job_results": JOB_RESULTS,
    "job_states": JOB_STATES,
    "responses": RESPONSES,
    "labelled_photons": LABELLED_PHOTONS,
    "staged_files": STAGED_FILES,
    "uncertainty_cases": UNCERTAINTY_CASES,
}

# Beam names of a granule, in the order the six spots are numbered.
BEAMS = ["gt1l", "gt1r", "gt2l", "gt2r", "gt3l", "gt3r"]

# Columns of the release 1 and 2 product photon schema, in product order.
RELEASE_1_COLUMNS = [
    "granule", "beam", "release", "index_ph", "index_seg", "class_ph", "confidence",
    "delta_time", "ellipse_h", "lat_ph", "lon_ph", "night_flag", "ortho_h", "sigma_thu",
    "sigma_tvu", "surface_h", "x_atc", "y_atc", "invalid_kd", "invalid_wind_speed",
    "low_confidence_flag", "sensor_depth_exceeded",
]

# Columns of the release 3 product photon schema.
RELEASE_3_COLUMNS = [
    "granule", "beam", "index_ph", "class_ph", "confidence", "delta_time", "ellipse_h",
    "index_seg", "segment_id", "lat_ph", "lon_ph", "night_flag", "ortho_h", "sigma_thu",
    "sigma_tvu", "surface_h", "x_atc", "y_atc", "kd", "surface_roughness",
]
