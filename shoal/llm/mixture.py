"""Mix sources to target weights by capped water-filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.common import WORD, free_name, keep, read

WEIGHT_CYCLE = (5.0, 2.0, 1.0)


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words between ASCII white space (null text: 0)."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                           .cast("long"))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to (source, source_size, weight).

    The mix takes ``share`` times all words.  Every source gets its share by
    weight, but at most ``max_epochs`` times its own size; what a full source
    can't take is shared out again by weight until no source is above its cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(level) > cap
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, cap)),
                          F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], max(level, (total - (row[1] or 0.0)) / row[2])
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def mix(docs: DataFrame, weights: DataFrame | None = None, share: float = 1.5,
        max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every document.

    ``taken`` is the number of words the mix takes from the document, repeats
    counted.  Each source is repeated whole as often as its target allows; the
    rest of the target goes to its documents in a seeded random order until it
    is used up, and the document at the cut gives only the words still needed,
    so a source meets its target to within rounding.  Documents that tie in
    the random order (repeated rows) share the cut.

    ``weights`` holds (source, weight), one row per source; without it sources in code point order,
    null last, weigh 5, 2, 1, repeating.  Documents without a source form a
    source of their own; empty texts have size 0 and nothing is taken; an empty
    table stays empty.  Columns of ``docs`` with the names added are replaced.
    """
    order = F.xxhash64("doc_id", F.lit(seed))
    # Words are counted where the texts are read; only the counts are moved.
    sizes = keep(with_size(docs.select("source", "text", order.alias("_order"))).drop("text"), "mix-sizes")
    # 4096 slices of the random order: the cut is found on slice totals first.
    slices = keep(sizes.groupBy("source", F.shiftright("_order", 52).alias("_slice"))
                  .agg(F.sum("size").alias("_size")), "mix-slices")
    sources = slices.groupBy("source").agg(F.sum("_size").alias("source_size"))
    if weights is None:
        rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        cycle = F.array(*map(F.lit, WEIGHT_CYCLE))
        sources = sources.withColumn("weight", cycle[rank % len(WEIGHT_CYCLE)])
    else:
        sources = sources.alias("s").join(
            weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
            "s.*", F.coalesce("w.weight", F.lit(0.0)).cast("double").alias("weight"))
    sources = keep(sources, "mix-sources")
    words = F.round("target").cast("long")
    targets = water_fill(sources, share, max_epochs).withColumns({
        "_rest": F.coalesce(F.try_mod(words, F.col("source_size")), F.lit(0)),
        "_whole": F.coalesce(F.try_divide(words, F.col("source_size")), F.lit(0)).cast("long")})

    def cut(rows: DataFrame, by: str, rest: str) -> DataFrame:
        """Per source, the step of the order in which the rest is used up."""
        before = F.sum("_size").over(Window.partitionBy("source").orderBy(by)) - F.col("_size")
        return (rows.withColumn("_before", before)
                .where((F.col("_before") <= F.col(rest))
                       & (F.col("_before") + F.col("_size") > F.col(rest)))
                .withColumn("_left", F.col(rest) - F.col("_before")))

    def with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on source, where null equals null."""
        right = right.withColumnRenamed("source", "_source")
        return left.join(right, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")

    in_slice = cut(with_source(slices, targets.select("source", "_rest")), "_slice", "_rest") \
        .select("source", "_slice", F.col("_left").alias("_slice_rest"))
    steps = with_source(sizes, in_slice).where(F.shiftright("_order", 52) == F.col("_slice")) \
        .groupBy("source", "_order", "_slice_rest").agg(F.sum("size").alias("_size"))
    cuts = cut(steps, "_order", "_slice_rest").select(
        "source", F.col("_order").alias("_cut"), (F.col("_left") / F.col("_size")).alias("_part"))
    plan = keep(with_source(targets, cuts, "left")
                .select("source", "source_size", "target", "_whole", "_cut", "_part"), "mix-plan")

    plain = docs.drop("size", "source_size", "target", "taken")
    key, name = free_name(plain, "plan_source"), free_name(plain, "plan")
    packed = plan.select(F.col("source").alias(key), F.struct(*plan.columns).alias(name))
    out, own = with_size(plain).join(packed, F.col("source").eqNullSafe(F.col(key))), F.col(name)
    again = (F.when(order < own["_cut"], F.col("size"))
             .when(order == own["_cut"], F.floor(F.col("size") * own["_part"]))
             .otherwise(0))
    taken = (own["_whole"] * F.col("size") + again).cast("long")
    return out.withColumns({"source_size": own["source_size"], "target": own["target"],
                            "taken": taken}).drop(key, name)


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a training mix takes from every document.

    Sources weigh 5, 2, 1 in turn and share one and a half times all words,
    none repeated more than twice.
    """
    docs = read(spark, folder, "documents").select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken")
