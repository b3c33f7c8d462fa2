"""Catalog, manifest and product-store bookkeeping.

These operators decide what exists, what was asked for, and what is still to
do: manifests are read into requested names, the store listing into current
objects, and anti joins give the remaining work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.functions import names
from shoal.functions import photons as P
from shoal.functions.calendar import period_end, period_no, period_start
from shoal.functions.common import base_name
from shoal.sources.tables import read_table

DEFAULT_PREFIX = "ATL24_"
DEFAULT_SUFFIXES = (".h5", ".iso.xml", ".empty")


# --- manifests --------------------------------------------------------------

def requested_names(manifest_lines: DataFrame, validate: bool = False) -> DataFrame:
    """Requested granule names from raw manifest lines.

    Lines are trimmed of spaces and tabs; comment lines (any '#') and blank lines
    are dropped.  Each distinct name keeps the file and line of its earliest
    occurrence.  In validation mode only raw lines longer than 30 characters
    count, and '.h5' is appended when missing.
    """
    lines = manifest_lines.where(~F.col("line").contains("#"))
    if validate:
        lines = lines.where(F.length("line") > 30)
    name = F.regexp_replace("line", r"^[ \t]+|[ \t]+$", "")
    lines = lines.where(name != "")
    if validate:
        name = F.when(name.endswith(".h5"), name).otherwise(F.concat(name, F.lit(".h5")))
    return (lines.select(name.alias("granule"), "file", "line_no")
            .groupBy("granule")
            .agg(F.min(F.struct("file", "line_no")).alias("first"))
            .select("granule", F.col("first.file").alias("first_file"),
                    F.col("first.line_no").alias("first_line")))


def read_manifests(spark: SparkSession, root: str, validate: bool = False) -> DataFrame:
    """Requested granule names from raw manifest lines: trimmed, without comments, blanks or
    repeats."""
    return requested_names(read_table(spark, root, "manifest_lines"), validate)


READ_MANIFESTS_SQL = """
WITH t AS (
  SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS granule, file, line_no
  FROM manifest_lines WHERE NOT contains(line, '#')
)
SELECT granule, arg_min(file, (file, line_no)) AS first_file,
       CAST(arg_min(line_no, (file, line_no)) AS INT) AS first_line
FROM t WHERE granule <> '' GROUP BY granule
"""


# --- store listing ----------------------------------------------------------

def current_objects(objects: DataFrame) -> DataFrame:
    """Each object key at its latest listing (listed_at, then last_modified, then size)."""
    latest = (objects.groupBy("object_key")
              .agg(F.max(F.struct("listed_at", "last_modified", "size_bytes")).alias("l")))
    return latest.select("object_key", base_name("object_key").alias("name"),
                         F.col("l.size_bytes").alias("size_bytes"),
                         F.col("l.last_modified").alias("last_modified"),
                         F.col("l.listed_at").alias("listed_at"))


def inventory(objects: DataFrame, prefix: str = DEFAULT_PREFIX,
              suffixes=DEFAULT_SUFFIXES) -> DataFrame:
    """Current objects whose base name starts with ``prefix`` and ends in a suffix."""
    name = base_name("object_key")
    keep = name.startswith(prefix) & F.greatest(*[name.endswith(s) for s in suffixes]) \
        if len(suffixes) > 1 else name.startswith(prefix) & name.endswith(suffixes[0])
    return current_objects(objects.where(keep)).select(
        "object_key", "name", "size_bytes", "last_modified")


def object_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stored objects at their latest listing, filtered on base-name prefix and suffix."""
    return inventory(read_table(spark, root, "objects"))


OBJECT_INVENTORY_SQL = """
WITH cur AS (
  SELECT object_key, arg_max(size_bytes, (listed_at, last_modified, size_bytes)) AS size_bytes,
         arg_max(last_modified, (listed_at, last_modified, size_bytes)) AS last_modified
  FROM objects GROUP BY object_key
)
SELECT object_key, regexp_extract(object_key, '[^/]*$') AS name, size_bytes, last_modified
FROM cur
WHERE starts_with(regexp_extract(object_key, '[^/]*$'), 'ATL24_')
  AND (ends_with(object_key, '.h5') OR ends_with(object_key, '.iso.xml') OR ends_with(object_key, '.empty'))
"""


def done_names(objects: DataFrame) -> DataFrame:
    """Distinct base names of current objects."""
    return current_objects(objects).select("name").distinct()


def _input_stem(granule: str = "granule") -> F.Column:
    return names.product_stem(granule, 1, 1)


def pending(requested: DataFrame, objects: DataFrame, exclude_empty: bool = False) -> DataFrame:
    """Requested names with no product (nor, unless excluded, an empty marker) stored.

    Only names ending in '.h5' can be matched to a product name.
    """
    done = done_names(objects)
    req = requested.select(
        "granule",
        F.when(F.col("granule").endswith(".h5"),
               F.concat(_input_stem(), F.lit(".h5"))).alias("data_name"),
        F.when(F.col("granule").endswith(".h5"),
               F.concat(_input_stem(), F.lit(".empty"))).alias("marker_name"))
    out = req.join(done, req.data_name == done.name, "left_anti")
    if not exclude_empty:
        out = out.join(done, out.marker_name == done.name, "left_anti")
    return out.select("granule")


def pending_granules(spark: SparkSession, root: str, exclude_empty: bool = False) -> DataFrame:
    """Requested granules with no stored product (an empty marker counts as done unless
    excluded)."""
    return pending(read_manifests(spark, root), read_table(spark, root, "objects"),
                   exclude_empty)


_REQUESTED_CTE = """
req AS (
  SELECT DISTINCT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS granule
  FROM manifest_lines WHERE NOT contains(line, '#')
),
requested AS (SELECT granule FROM req WHERE granule <> ''),
done AS (SELECT DISTINCT regexp_extract(object_key, '[^/]*$') AS name FROM objects),
stems AS (
  SELECT granule,
         CASE WHEN ends_with(granule, '.h5') THEN
           CASE WHEN instr(granule[1:-4], 'ATL03') > 0
                THEN substr(granule[1:-4], 1, instr(granule[1:-4], 'ATL03') - 1) || 'ATL24'
                     || substr(granule[1:-4], instr(granule[1:-4], 'ATL03') + 5)
                ELSE granule[1:-4] END || '_001_01' END AS stem
  FROM requested
)
"""

PENDING_GRANULES_SQL = "WITH " + _REQUESTED_CTE + """
SELECT granule FROM stems
WHERE stem IS NULL OR (stem || '.h5' NOT IN (SELECT name FROM done)
                       AND stem || '.empty' NOT IN (SELECT name FROM done))
"""


def backlog(requested: DataFrame, granules: DataFrame, objects: DataFrame) -> DataFrame:
    """One row: requested, existing in the catalog, already processed, remaining."""
    catalog = granules.select("granule").distinct()
    existing = requested.select("granule").join(catalog, "granule", "left_semi")
    still = pending(existing, objects).withColumn("still", F.lit(True))
    tally = requested.select("granule").join(
        existing.withColumn("exists", F.lit(True)), "granule", "left").join(
        still, "granule", "left")
    return tally.agg(
        F.count("*").alias("requested"),
        F.count_if(F.col("exists").isNotNull()).alias("existing"),
        F.count_if(F.col("exists").isNotNull() & F.col("still").isNull()).alias("processed"),
        F.count_if(F.col("exists").isNotNull() & F.col("still").isNotNull()).alias("remaining"),
    )


def backlog_report(spark: SparkSession, root: str) -> DataFrame:
    """How many requested granules exist in the catalog, are processed, and remain."""
    return backlog(read_manifests(spark, root), read_table(spark, root, "granules"),
                   read_table(spark, root, "objects"))


BACKLOG_REPORT_SQL = "WITH " + _REQUESTED_CTE + """,
flags AS (
  SELECT granule, granule IN (SELECT granule FROM granules) AS existing,
         stem IS NOT NULL AND (stem || '.h5' IN (SELECT name FROM done)
                               OR stem || '.empty' IN (SELECT name FROM done)) AS is_done
  FROM stems
)
SELECT count(*) AS requested, count_if(existing) AS existing,
       count_if(existing AND is_done) AS processed, count_if(existing AND NOT is_done) AS remaining
FROM flags
"""


def audit_outputs(granules: DataFrame, objects: DataFrame) -> DataFrame:
    """Status of the expected release 1 product of each input granule."""
    cur = (current_objects(objects).groupBy("name")
           .agg(F.max(F.col("size_bytes") > 0).alias("nonzero")))
    expected = granules.where(F.col("short_name") == "ATL03").select(
        "granule", _input_stem().alias("stem"))
    data = cur.select(F.col("name").alias("product"), "nonzero")
    marker = cur.select(F.col("name").alias("marker"), F.lit(True).alias("has_marker"))
    out = (expected.withColumn("product", F.concat("stem", F.lit(".h5")))
           .withColumn("marker", F.concat("stem", F.lit(".empty")))
           .join(data, "product", "left").join(marker, "marker", "left"))
    status = (F.when(F.col("has_marker").isNotNull(), "Empty")
              .when(F.coalesce(F.col("nonzero"), F.lit(False)), "Valid")
              .otherwise("Missing"))
    return out.select("granule", "product", status.alias("status"))


def output_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status of the expected release 1 product of every input granule: Empty, Missing or Valid."""
    return audit_outputs(read_table(spark, root, "granules"), read_table(spark, root, "objects"))


_CURRENT_CTE = """
cur AS (
  SELECT object_key, regexp_extract(object_key, '[^/]*$') AS name,
         arg_max(size_bytes, (listed_at, last_modified, size_bytes)) AS size_bytes,
         arg_max(last_modified, (listed_at, last_modified, size_bytes)) AS last_modified,
         max(listed_at) AS listed_at
  FROM objects GROUP BY object_key
)
"""

_ATL03_STEM = """(CASE WHEN ends_with(granule, '.h5') THEN granule[1:-4] ELSE granule END)"""

OUTPUT_AUDIT_SQL = "WITH " + _CURRENT_CTE + """,
exp AS (
  SELECT granule,
         regexp_replace(""" + _ATL03_STEM + """, 'ATL03', 'ATL24') || '_001_01' AS stem
  FROM granules WHERE short_name = 'ATL03'
)
SELECT granule, stem || '.h5' AS product,
       CASE WHEN EXISTS (SELECT 1 FROM cur WHERE name = stem || '.empty') THEN 'Empty'
            WHEN EXISTS (SELECT 1 FROM cur WHERE name = stem || '.h5' AND size_bytes > 0) THEN 'Valid'
            ELSE 'Missing' END AS status
FROM exp
"""


def resolve_names(wanted: DataFrame, granules: DataFrame) -> DataFrame:
    """Resolve wanted names against the catalog, falling back from _006_01 to _006_02."""
    catalog = granules.select(F.col("granule").alias("known")).distinct()
    w = wanted.select(F.col("granule").alias("wanted")).distinct().withColumn(
        "fallback", F.when(F.col("wanted").endswith("_006_01.h5"),
                           F.regexp_replace("wanted", r"_006_01\.h5$", "_006_02.h5")))
    exact = catalog.select(F.col("known").alias("wanted"), F.col("known").alias("exact"))
    second = catalog.select(F.col("known").alias("fallback"), F.col("known").alias("second"))
    out = w.join(exact, "wanted", "left").join(second, "fallback", "left")
    resolved = F.coalesce("exact", "second")
    return out.select("wanted", resolved.alias("resolved"), resolved.isNotNull().alias("valid"))


def validation_set(spark: SparkSession, root: str) -> DataFrame:
    """Wanted validation granules resolved against the catalog, falling back to the second
    version of a name."""
    return resolve_names(read_manifests(spark, root, validate=True),
                         read_table(spark, root, "granules"))


VALIDATION_SET_SQL = """
WITH t AS (
  SELECT regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g') AS n
  FROM manifest_lines WHERE NOT contains(line, '#') AND length(line) > 30
),
w AS (
  SELECT DISTINCT CASE WHEN ends_with(n, '.h5') THEN n ELSE n || '.h5' END AS wanted
  FROM t WHERE n <> ''
)
SELECT wanted, resolved, resolved IS NOT NULL AS valid FROM (
  SELECT wanted,
         CASE WHEN wanted IN (SELECT granule FROM granules) THEN wanted
              WHEN ends_with(wanted, '_006_01.h5')
                   AND (wanted[1:-11] || '_006_02.h5') IN (SELECT granule FROM granules)
              THEN wanted[1:-11] || '_006_02.h5' END AS resolved
  FROM w)
"""


# --- plans of work ----------------------------------------------------------

def plan_batches(granules: DataFrame, objects: DataFrame, limit: int = 100_000,
                 size: int = 10_000, name: str = "run") -> DataFrame:
    """Cut the catalog granules without product or marker into named batches.

    Granules are capped per cycle in name order.  Numbering across cycles adds
    each cycle's offset, found from per-cycle counts, to the rank within the
    cycle, so no single task ever numbers the whole list.  A cycle holds at
    most one granule per track and region, which bounds the per-cycle window.
    """
    listed = objects.select(base_name("object_key").alias("name")).distinct()
    cand = granules.where(F.col("short_name") == "ATL03").select(
        "granule", "cycle", _input_stem().alias("stem"))
    cand = (cand.join(listed, F.concat(cand.stem, F.lit(".h5")) == listed.name, "left_anti")
            .join(listed, F.concat(cand.stem, F.lit(".empty")) == listed.name, "left_anti"))
    ranked = cand.withColumn(
        "rank", F.row_number().over(Window.partitionBy("cycle").orderBy("granule")) - 1
    ).where(F.col("rank") < limit)
    counts = ranked.groupBy("cycle").agg(F.count("*").alias("kept"))
    offsets = counts.withColumn(
        "offset",
        F.coalesce(F.sum("kept").over(Window.orderBy("cycle").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("cycle", "offset")
    n = F.col("offset") + F.col("rank")
    return ranked.join(F.broadcast(offsets), "cycle").select(
        "granule", "cycle",
        F.concat(F.lit(name + "_"), (F.floor(n / size) * size).cast("long").cast("string"))
        .alias("batch"),
        (n % size).cast("int").alias("pos"))


def plan_submissions(spark: SparkSession, root: str) -> DataFrame:
    """Catalog granules without a product, capped per cycle and cut into named batches."""
    return plan_batches(read_table(spark, root, "granules"), read_table(spark, root, "objects"))


PLAN_SUBMISSIONS_SQL = """
WITH listed AS (SELECT DISTINCT regexp_extract(object_key, '[^/]*$') AS name FROM objects),
cand AS (
  SELECT granule, cycle,
         regexp_replace(""" + _ATL03_STEM + """, 'ATL03', 'ATL24') || '_001_01' AS stem
  FROM granules WHERE short_name = 'ATL03'
),
rem AS (
  SELECT granule, cycle, row_number() OVER (PARTITION BY cycle ORDER BY granule) - 1 AS r
  FROM cand WHERE stem || '.h5' NOT IN (SELECT name FROM listed)
              AND stem || '.empty' NOT IN (SELECT name FROM listed)
),
kept AS (SELECT granule, cycle, row_number() OVER (ORDER BY cycle, granule) - 1 AS n
         FROM rem WHERE r < 100000)
SELECT granule, cycle, 'run_' || CAST((n // 10000) * 10000 AS VARCHAR) AS batch,
       CAST(n % 10000 AS INT) AS pos
FROM kept
"""


def pair_atmosphere_granules(granules: DataFrame) -> DataFrame:
    """Pair each ATL03 granule with the last listed ATL09 granule of its cycle and track."""
    atl09 = (granules.where(F.col("short_name") == "ATL09")
             .groupBy("cycle", "rgt")
             .agg(F.max_by("granule", F.struct("listed_at", "granule")).alias("atl09_granule")))
    atl03 = granules.where(F.col("short_name") == "ATL03").select("granule", "cycle", "rgt")
    return atl03.join(atl09, ["cycle", "rgt"], "left").select(
        "granule", "cycle", "rgt", "atl09_granule",
        F.col("atl09_granule").isNotNull().alias("paired"))


def pair_atmosphere(spark: SparkSession, root: str) -> DataFrame:
    """Each input granule's atmosphere granule of the same cycle and track, if any."""
    return pair_atmosphere_granules(read_table(spark, root, "granules"))


PAIR_ATMOSPHERE_SQL = """
WITH a AS (
  SELECT cycle, rgt, arg_max(granule, (listed_at, granule)) AS atl09_granule
  FROM granules WHERE short_name = 'ATL09' GROUP BY cycle, rgt
)
SELECT g.granule, g.cycle, g.rgt, a.atl09_granule, a.atl09_granule IS NOT NULL AS paired
FROM granules g LEFT JOIN a ON g.cycle = a.cycle AND g.rgt = a.rgt
WHERE g.short_name = 'ATL03'
"""


# --- names, seasons, periods ------------------------------------------------

def parse_names(granules: DataFrame) -> DataFrame:
    """Acquisition date, track, cycle, region, input release and orbit from each name."""
    g = F.col("granule")
    return granules.select(
        "granule", names.acquired_date(g).alias("acquired"), names.rgt(g).alias("rgt"),
        names.cycle(g).alias("cycle"), names.region(g).alias("region"),
        names.input_release(g).alias("release"),
        names.orbit(names.cycle(g), names.rgt(g)).cast("int").alias("orbit"))


def granule_name_parse(spark: SparkSession, root: str) -> DataFrame:
    """Acquisition date, track, cycle, region, release and orbit parsed from every catalog name."""
    return parse_names(read_table(spark, root, "granules"))


def _digits_sql(start: int, n: int) -> str:
    return (f"CASE WHEN regexp_full_match(substr(granule, {start}, {n}), '[0-9]{{{n}}}') "
            f"THEN CAST(substr(granule, {start}, {n}) AS INT) END")


GRANULE_NAME_PARSE_SQL = f"""
SELECT granule,
       CAST(try_strptime(substr(granule, 7, 8), '%Y%m%d') AS DATE) AS acquired,
       {_digits_sql(22, 4)} AS rgt, {_digits_sql(26, 2)} AS cycle, {_digits_sql(28, 2)} AS region,
       substr(granule, 31, 3) AS release,
       ({_digits_sql(26, 2)} - 1) * 1387 + {_digits_sql(22, 4)} AS orbit
FROM granules
"""


def seasons(granules: DataFrame) -> DataFrame:
    g = F.col("granule")
    return granules.where(F.col("short_name") == "ATL03").select(
        "granule", names.month(g).alias("month"), names.region(g).alias("region"),
        names.season(names.month(g), names.region(g)).alias("season"))


def granule_season(spark: SparkSession, root: str) -> DataFrame:
    """Season of every input granule in its own hemisphere."""
    return seasons(read_table(spark, root, "granules"))


GRANULE_SEASON_SQL = f"""
SELECT granule, {_digits_sql(11, 2)} AS month, {_digits_sql(28, 2)} AS region,
       CASE WHEN {_digits_sql(28, 2)} < 8 THEN ({_digits_sql(11, 2)} - 1) // 3
            ELSE (({_digits_sql(11, 2)} - 1) // 3 + 2) % 4 END AS season
FROM granules WHERE short_name = 'ATL03'
"""


def name_products(granules: DataFrame, release: int = 1, version: int = 1) -> DataFrame:
    g = F.col("granule")
    product = names.product_name(g, release, version)
    return granules.where(F.col("short_name") == "ATL03").select(
        "granule", product.alias("product"),
        names.product_name(g, release + 1, version).alias("next_release"),
        names.product_source(product).alias("source"))


def product_naming(spark: SparkSession, root: str) -> DataFrame:
    """Product name, next-release name and source name of every input granule."""
    return name_products(read_table(spark, root, "granules"))


PRODUCT_NAMING_SQL = """
WITH s AS (
  SELECT granule, CASE WHEN instr(st, 'ATL03') > 0
                       THEN substr(st, 1, instr(st, 'ATL03') - 1) || 'ATL24' || substr(st, instr(st, 'ATL03') + 5)
                       ELSE st END AS stem
  FROM (SELECT granule, """ + _ATL03_STEM + """ AS st FROM granules WHERE short_name = 'ATL03')
)
SELECT granule, stem || '_001_01.h5' AS product, stem || '_002_01.h5' AS next_release,
       replace(substr(stem || '_001_01.h5', 1, 36), 'ATL24', 'ATL03') || '.h5' AS source
FROM s
"""


def periods(granules: DataFrame) -> DataFrame:
    day = P.utc_date("start_utc")
    return granules.where(F.col("short_name") == "ATL03").select(
        "granule", day.alias("acquired"), period_start(day).alias("period_start"),
        period_end(day).alias("period_end"), period_no(day).alias("period_no"))


def granule_periods(spark: SparkSession, root: str) -> DataFrame:
    """The 8-day composite period of every input granule's acquisition date."""
    return periods(read_table(spark, root, "granules"))


GRANULE_PERIODS_SQL = """
WITH d AS (SELECT granule, CAST(timezone('UTC', start_utc) AS DATE) AS acquired
           FROM granules WHERE short_name = 'ATL03')
SELECT granule, acquired,
       CAST(make_date(year(acquired), 1, 1) + INTERVAL (((dayofyear(acquired) - 1) // 8) * 8) DAY AS DATE) AS period_start,
       CAST(least(make_date(year(acquired), 1, 1) + INTERVAL (((dayofyear(acquired) - 1) // 8) * 8 + 7) DAY,
             make_date(year(acquired), 12, 31)) AS DATE) AS period_end,
       CAST((dayofyear(acquired) - 1) // 8 + 1 AS INT) AS period_no
FROM d
"""


def manifest_text_lines(spark: SparkSession, glob: str) -> DataFrame:
    """Raw lines of manifest text files as (file, line_no, line).

    Each file is read whole (manifests are small) and split into lines, so the
    line numbers are exact; many files are read in parallel.
    """
    docs = spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("text"))
    lines = docs.select("file", F.posexplode(F.split(F.regexp_replace("text", "\r\n", "\n"),
                                                     "\n")).alias("i", "line"))
    return lines.select("file", (F.col("i") + 1).cast("int").alias("line_no"), "line")


def eight_day_calendar(spark: SparkSession, first_year: int, last_year: int,
                       name_pattern: str | None = None) -> DataFrame:
    """Every 8-day composite period of the years: start, end, position in the year
    and, with ``name_pattern`` (``{start}`` and ``{end}`` as yyyyDDD), its file name."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    starts = years.select("year", F.explode(F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31)),
        F.expr("INTERVAL 8 DAYS"))).alias("period_start"))
    out = starts.select("year", "period_start", period_end("period_start").alias("period_end"),
                        period_no("period_start").alias("period_no"))
    if name_pattern:
        start, end = F.date_format("period_start", "yyyyDDD"), F.date_format("period_end", "yyyyDDD")
        parts = name_pattern.replace("{start}", "\x00s\x00").replace("{end}", "\x00e\x00").split("\x00")
        cols = [start if p == "s" else end if p == "e" else F.lit(p) for p in parts if p != ""]
        out = out.withColumn("file_name", F.concat(*cols))
    return out


def incremental_todo(listed: DataFrame, done: DataFrame, errors: DataFrame | None = None,
                     reprocess: bool = False, key: str = "granule") -> DataFrame:
    """Listed items not yet done.  With ``reprocess``, items that ended in error
    are taken out of the done set first, so they are listed again.

    ``done`` and ``errors`` hold one row per finished item (never photons), so
    they are broadcast after a size check.
    """
    from shoal.operators.dedupe import sized_broadcast
    finished = done.select(key).distinct()
    if reprocess and errors is not None:
        finished = finished.join(errors.select(key).distinct(), key, "left_anti")
    return listed.join(sized_broadcast(finished), key, "left_anti")
