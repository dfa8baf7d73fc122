"""Mixing sources to target weights: capped water-filling, then seeded repetition of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from papergraph.llm.expressions import read_table, words
from papergraph.runtime import fresh_work_path

MAX_EPOCHS = 3
CELLS = 1024
SEED = 17
DRAWS = 1 << 62
#: A document over this part of what a source has still to give counts as long.
LONG = 0.01
ADDED = ("size", "source_size", "target", "copies")
STEPS = "array<struct<low:double,high:double,last:long>>"


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, repeating over the sources by code point, null last."""
    order = F.expr("row_number() over (order by source is null, source)")
    return sources.withColumn("weight", ((order - 1) % 3 + 1).cast("double"))


def fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``: the share of the total size that each source gives to the mix.

    Shares follow the weights. A source whose share exceeds ``max_epochs`` times its size is
    clamped there, and the excess is shared out among the others by weight, until no share is too
    large. Each round brings two sums to the driver. Sources of no size get no share.
    """
    limit = F.col("source_size") * float(max_epochs)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, None
    while True:
        over = limit <= F.col("weight") * level
        n, held, weight = sources.agg(
            F.sum(over.cast("int")), F.sum(F.when(over, limit)), F.sum(F.when(~over, F.col("weight")))
        ).first()
        if n == clamped or not weight:
            return sources.withColumn("target", F.least(limit, F.col("weight") * level))
        level, clamped = (total - (held or 0.0)) / weight, n


def _taken(steps: Column, size: Column, draw: Column) -> Column:
    """Whether a step takes the document: each takes one range of sizes up to a point of the seeded order."""
    return F.exists(steps, lambda s: (size > s["low"]) & (size <= s["high"]) & (draw <= s["last"]))


def _next_step(rows: DataFrame) -> DataFrame:
    """How far each source's ``rows`` fit into its ``gap`` in the seeded order, and the size that stopped them."""
    bounds = [F.first(c).alias(c) for c in ("gap", "low", "high")]
    cells = rows.groupBy("source", "cell").agg(F.sum("size").alias("n"), F.max("draw").alias("end"), *bounds)
    cells = cells.withColumn("upto", F.expr("sum(n) over (partition by source order by cell)"))
    fits = F.col("upto") <= F.col("gap")
    whole = cells.groupBy("source").agg(F.max(F.when(fits, F.col("end"))).alias("end"), F.max(F.when(fits, F.col("upto"))).alias("upto"), *bounds)
    edge = cells.filter(~fits & (F.col("upto") - F.col("n") <= F.col("gap"))).select("source", "cell", (F.col("upto") - F.col("n")).alias("before"))
    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    ranked = (
        rows.alias("a").join(edge.alias("b"), same & (F.col("a.cell") == F.col("b.cell")))
        .groupBy("a.source", "draw").agg(F.sum("size").alias("n"), F.max("size").alias("size"), F.first("before").alias("before"), F.first("gap").alias("gap"))
        .withColumn("sum", F.expr("before + sum(n) over (partition by source order by draw)"))
    )
    fits = F.col("sum") <= F.col("gap")
    cuts = ranked.groupBy("source").agg(
        F.max(F.when(fits, F.col("draw"))).alias("draw"), F.max(F.when(fits, F.col("sum"))).alias("sum"),
        F.min(F.when(~fits, F.struct("draw", "size")))["size"].alias("blocked"),
    )
    return whole.alias("a").join(cuts.alias("b"), same, "left").select(
        "a.source", "low", "high", F.coalesce("draw", "end", F.lit(-1)).alias("last"), F.coalesce("sum", "upto", F.lit(0)).alias("added"), "blocked"
    )


def mix(docs: DataFrame, size: Column, weigh=cycling_weights, max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Adds ``size``, ``source_size``, ``target`` and ``copies`` to every document.

    Every document of a source is taken as often as the target holds the source whole. The rest is
    filled in a seeded random order: first with documents that are long against it, by their share
    of the source, then with short ones, then with whatever still fits, and last with the document
    that brings the source closer. So a long document leaves no gap that short ones could fill. No window sees a
    whole source: sums over cells of the random order find the cell in which the rest is met, and
    only that cell's rows are ranked. Reruns take the same documents. Null is a source of its own;
    rows with equal ids, sources and sizes are taken or left together. Columns of these names in
    ``docs`` are replaced.
    """
    spark = docs.sparkSession
    draw = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.lit(seed)), 2)
    sized = docs.select(*[c for c in docs.columns if c not in ADDED], size.cast("long").alias("size"))
    path = fresh_work_path(spark, "mixing")
    sized.select("source", "size", draw.alias("draw")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes").withColumn("cell", F.expr(f"draw div {DRAWS // CELLS}L"))

    weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size"))).write.parquet(f"{path}/sources")
    sources = fill(spark.read.parquet(f"{path}/sources"), max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0)
    sources = sources.withColumn("whole", whole.cast("long"))
    sources = sources.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))

    share = F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumn("share", share * float(DRAWS))

    same = F.col("a.source").eqNullSafe(F.col("b.source"))
    plan = sources.select("*", F.col("rest").alias("gap"), F.col("rest").alias("limit"), F.array().cast(STEPS).alias("steps"))
    turn = 0
    while True:
        plan.write.parquet(f"{path}/plan_{turn}")
        plan = spark.read.parquet(f"{path}/plan_{turn}")
        # First long documents by their share, then short ones, then whatever still fits.
        long = F.col("rest") * LONG
        low = long if turn == 0 else F.lit(0.0)
        high = F.least("limit", F.greatest(long, F.lit(1.0))) if turn == 1 else F.col("limit")
        until = F.col("share") if turn == 0 else F.lit(float(DRAWS))
        bounds = plan.select("source", "gap", "steps", low.alias("low"), high.alias("high"), until.alias("until"))
        rows = (
            sizes.alias("a").join(bounds.alias("b"), same)
            .filter((F.col("size") > F.col("low")) & (F.col("size") <= F.col("high")) & (F.col("draw") < F.col("until")))
            .filter(~_taken(F.col("steps"), F.col("size"), F.col("draw")))
            .select("a.source", "size", "draw", "cell", "gap", "low", "high")
        )
        _next_step(rows).write.parquet(f"{path}/steps_{turn}")
        step = spark.read.parquet(f"{path}/steps_{turn}")
        if turn > 1 and step.isEmpty():
            break
        gap = F.col("gap") - F.coalesce("added", F.lit(0))
        # Later steps leave out sizes that did not fit, so that they come to an end.
        limit = F.least(gap, F.col("blocked") - 1) if turn > 1 else gap
        steps = F.when(F.col("last") >= 0, F.concat("steps", F.array(F.struct("low", "high", "last")).cast(STEPS))).otherwise(F.col("steps"))
        plan = plan.alias("a").join(step.alias("b"), same, "left").select(
            *[f"a.{c}" for c in sources.columns], gap.alias("gap"), limit.alias("limit"), steps.alias("steps")
        )
        turn += 1

    # One more document fills the gap that is left, if it brings the source closer.
    miss = F.abs(F.col("gap") - F.col("size"))
    fillers = (
        sizes.alias("a").join(plan.alias("b"), same)
        .filter((miss < F.col("gap")) & ~_taken(F.col("steps"), F.col("size"), F.col("draw")))
        .groupBy("a.source").agg(F.min(F.struct(miss, "draw"))["draw"].alias("filler"))
    )
    plan.alias("a").join(fillers.alias("b"), same, "left").select("a.*", "filler").write.parquet(f"{path}/plan")

    plan = spark.read.parquet(f"{path}/plan").withColumnRenamed("source", "mixed_source")
    joined = sized.join(plan, sized["source"].eqNullSafe(plan["mixed_source"]))
    # Documents of no size cost nothing and come by their share.
    once = _taken(plan["steps"], sized["size"], draw) | (draw == plan["filler"]) | ((sized["size"] == 0) & (draw < plan["share"]))
    copies = plan["whole"] + F.when(once, 1).otherwise(0)
    return joined.select(*[sized[c] for c in sized.columns], plan["source_size"], plan["target"], copies.alias("copies"))


def word_count(text: Column) -> Column:
    return F.size(words(text))


def repeat_to_weights(docs: DataFrame) -> DataFrame:
    """The mixed documents themselves, each as many times as the mix takes it, with all their own columns."""
    own = {c: f"{c} of the document" for c in docs.columns if c in ADDED}
    mixed = mix(docs.withColumnsRenamed(own), word_count(docs["text"]))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return mixed.select(*[F.col(own.get(c, c)).alias(c) for c in docs.columns], repeats.alias("repeat of the mix")).drop("repeat of the mix")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's size and target."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mix(docs, word_count(docs["text"]))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
