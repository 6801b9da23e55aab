"""Mix sources to target weights that change over the training run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.tables import numbered, read, saved

#: How often a document is read at most.
REPEATS = 3
#: Parts that the documents of a source are counted in at least, and rows for each further part.
PARTS, PART_ROWS = 64, 100_000
_WORD = r"[^\x20\x09-\x0D]++"


def _integrated(schedules: DataFrame) -> DataFrame:
    """``source, weight, segments``: the area under each source's weights and the pieces it consists of."""
    time = Window.partitionBy("source").orderBy("at", "weight")
    pieces = (schedules.select("source", F.col("at").cast("double").alias("at"), F.col("weight").cast("double").alias("w0"),
                               F.lead(F.col("weight").cast("double")).over(time).alias("w1"),
                               (F.lead(F.col("at").cast("double")).over(time) - F.col("at")).alias("span"))
              .withColumn("area", (F.col("w0") + F.col("w1")) / 2 * F.col("span")).where("area > 0"))
    before = Window.partitionBy("source").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    piece = F.struct(F.coalesce(F.sum("area").over(before), F.lit(0.0)).alias("before"), "at", "span", "w0", "w1")
    return (pieces.withColumn("piece", piece).groupBy("source")
            .agg(F.sum("area").alias("weight"), F.sort_array(F.collect_list("piece")).alias("segments")))


def _time_of(area: Column) -> Column:
    """When the area under the source's weights has grown to ``area``; weights are straight lines between knots."""
    piece = F.try_element_at(F.filter("segments", lambda s: s["before"] <= area), F.lit(-1))
    left = area - piece["before"]
    slope = (piece["w1"] - piece["w0"]) / piece["span"]
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * slope * left, F.lit(0.0)))
    return piece["at"] + F.coalesce(F.try_divide(2 * left, piece["w0"] + root), F.lit(0.0))


def _targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Add each source's ``target``: its share by weight of all words, at most ``repeats`` times its own.

    What lies above that limit is shared anew among the others until no source
    is above it.  Each round reads three sums; the sources stay distributed.
    """
    cap = F.col("source_size") * repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > cap
        row = sources.agg(F.count_if(over), F.sum(F.when(over, cap)), F.sum(F.when(~over, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            break
        full, level = row[0], (total - (row[1] or 0)) / row[2]
    return sources.withColumn("target", F.least(F.col("weight") * level, cap).cast("double"))


def mix_sources(docs: DataFrame, schedules: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, readings`` for every document, in order of first reading.

    ``schedules(source, at, weight)`` gives the knots of each source's weight
    over the training run, linear in between.  The area under the weights is a
    source's share of all words.  Its documents stand in a fixed random order;
    each is read when the source's demand has grown to the words before it,
    and all are read again from the start while demand lasts, ``repeats`` times
    at most.  ``readings`` holds the time and the number of words of each
    reading; the last document of a source is cut where its demand ends, so
    ``taken`` adds up to the target.

    Sizes are words; a null, empty or blank text has none and is never read.
    A source without a schedule has weight 0, a null source is a source of its
    own.  Rows that repeat a doc_id count as documents of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    order = F.xxhash64("doc_id", "text", F.lit("order"))
    rows = saved(docs.select("doc_id", "source", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("size"),
                             order.alias("order")))
    n = max(PARTS, rows.count() // PART_ROWS)
    rows = rows.withColumn("part", F.pmod("order", F.lit(n)))
    parts = saved(rows.groupBy("source", "part").agg(F.sum("size").alias("words")))
    plans = _integrated(schedules).withColumnRenamed("source", "planned")
    sources = parts.groupBy("source").agg(F.sum("words").alias("source_size")) \
        .join(plans, F.col("source").eqNullSafe(F.col("planned")), "left").drop("planned").fillna(0.0, ["weight"])
    sources = _targets(saved(sources), repeats).withColumnRenamed("source", "of")

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (parts.withColumn("start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
             .join(sources, F.col("source").eqNullSafe(F.col("of")))
             .select("of", F.col("part").alias("of_part"), "start", "source_size", "target", "weight", "segments"))
    inside = Window.partitionBy("source", "part").orderBy("order", "doc_id", "size") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))) \
        .join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))

    def reading(turn: Column) -> Column:
        begin = F.col("start") + F.col("inside") + turn * F.col("source_size")
        words = F.least(F.col("size"), F.round("target").cast("long") - begin)
        done = F.try_divide(begin.cast("double"), F.col("target"))
        return F.struct(_time_of(done * F.col("weight")).alias("at"), words.alias("words"))

    readings = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), reading), lambda r: r["words"] > 0)
    taken = F.aggregate("readings", F.lit(0).cast("long"), lambda n, r: n + r["words"])
    return (rows.withColumn("readings", readings).withColumn("taken", taken)
            .orderBy(F.get("readings", F.lit(0))["at"].asc_nulls_last(), "order", "doc_id")
            .select("doc_id", "source", "size", "source_size", "target", "taken", "readings"))


def training_order(mixed: DataFrame) -> DataFrame:
    """``doc_id, at, words``: one row for each reading of a document, range-sorted by time."""
    return (mixed.select("doc_id", F.explode("readings").alias("r")).select("doc_id", "r.at", "r.words")
            .orderBy("at", "doc_id"))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents; sources weigh 1, 2 and 3 in turn, and every other one fades while the rest grow."""
    docs = read(spark, root, "documents")
    sources = numbered(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weight = F.col("place") % 3 + 1
    slope = F.when(F.col("place") % 2 == 0, 0.5).otherwise(-0.5)
    knots = F.array(*(F.struct(F.lit(at).alias("at"), (weight * (1 + slope * side)).alias("weight"))
                      for at, side in ((0.0, -1), (1.0, 1))))
    schedules = sources.select("source", F.inline(knots))
    return mix_sources(docs, schedules).select("doc_id", "size", "source_size", "target", "taken", "source", "readings")
