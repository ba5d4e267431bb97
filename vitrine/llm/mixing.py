"""Mixes the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target in words.  A document is expected ``rate`` times in
the mix: its whole copies are certain, and the remaining fraction ``p`` is an
inclusion probability.  Documents are ranked by the odds of a fixed random
number over the odds of ``p``, and those that rank first are taken until the
source's words are reached.  One document per source is then added or dropped
where that comes closer to the target.

Null texts have no words.  A null source is a source of its own.  Equal rows
are drawn together.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.lineage import cut

WORD = r"[^\x20\x09-\x0D]+"
#: Bins of the rank; the cut is found between bins first, then inside one bin.
BINS = 1 << 16
#: Rank of a document without a fraction to draw.
NEVER = 2.0


def _share_out(groups: DataFrame, within: list[str], total: Column, weight: str, size: str, most: float) -> DataFrame:
    """Adds ``target``: ``total`` shared by ``weight`` among the rows of each
    ``within``, none above ``most`` times its ``size``; what is above goes to
    the others by weight.  Rows that fill up first are settled first."""
    w = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    order = w.orderBy(F.col(size) / F.col(weight), size)
    limit = F.col(size) * F.lit(float(most))
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    marked = groups.withColumn("_full", (total - before) * F.col(weight) >= limit * others)
    settled = F.coalesce(F.sum(F.when(F.col("_full"), limit)).over(w), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("_full"), F.col(weight))).over(w)
    return marked.withColumn("target", F.when(F.col("_full"), limit)
                             .otherwise((total - settled) * F.col(weight) / open_weight)).drop("_full")


def _sized(docs: DataFrame, preference: Column | None, seed: int) -> DataFrame:
    """Every row as ``row``, with its source, preference, words and random number."""
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11)
    return docs.select(
        F.struct("*").alias("row"), F.col("source").alias("_source"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("_preference"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("_size"),
        ((number + F.lit(0.5)) / F.lit(float(1 << 53))).alias("_u"))


def _ranked(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Joins each row with its source's plan and ranks it by its odds."""
    p = F.col("rate") - F.floor("rate")
    ahead = F.col("_u") * (1 - p)
    on = sized["_source"].eqNullSafe(plan["source"]) & (sized["_preference"] == plan["preference"])
    return (sized.join(plan, on).withColumn("_whole", F.floor("rate"))
            .withColumn("_rank", F.when(p > 0, ahead / (ahead + (1 - F.col("_u")) * p)).otherwise(NEVER)))


def plan_mix(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: float = 2.0,
             preference: Column | None = None, seed: int = 7) -> DataFrame:
    """What each source contributes: one row per source and preference.

    ``docs`` has doc_id, text and source; ``weights`` has source and weight.
    The mix has ``share`` times the words of all documents and repeats no
    document more than ``most`` times.  ``preference``, a positive number with
    few distinct values, makes documents of a source that much likelier."""
    sized = cut(_sized(docs.select("doc_id", "text", "source", *_others(docs, preference)), preference, seed)
                .select(F.col("row.doc_id").alias("_id"), "_source", "_preference", "_size", "_u"))
    levels = sized.groupBy("_source", "_preference").agg(F.sum("_size").alias("level_size"))
    sources = levels.groupBy("_source").agg(F.sum("level_size").alias("source_size"))
    sources = sources.join(weights.select(F.col("source").alias("_named"), F.col("weight").cast("double").alias("weight")),
                           F.col("_source").eqNullSafe(F.col("_named"))).drop("_named")
    everything = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(float(share))
    sources = _share_out(sources.withColumn("_total", everything), [], F.col("_total"), "weight", "source_size", most)
    levels = levels.join(sources.withColumnsRenamed({"target": "source_target", "_source": "_of"}).drop("_total", "weight"),
                         F.col("_source").eqNullSafe(F.col("_of"))).drop("_of")
    levels = levels.withColumn("_weight", F.greatest(F.col("level_size"), F.lit(1)) * F.col("_preference"))
    levels = _share_out(levels, ["_source"], F.col("source_target"), "_weight", "level_size", most)
    plan = levels.select(F.col("_source").alias("source"), F.col("_preference").alias("preference"), "source_size",
                         F.col("source_target").alias("target"),
                         F.when(F.col("level_size") > 0, F.col("target") / F.col("level_size")).otherwise(1.0).alias("rate"))
    return _with_cut(sized, cut(plan))


def _others(docs: DataFrame, preference: Column | None) -> list[str]:
    """Columns that a preference may read, beside those always read."""
    return [] if preference is None else [c for c in docs.columns if c not in ("doc_id", "text", "source")]


def _with_cut(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Adds the rank at which each source reaches its words (``last``), and the
    one document that is then added or dropped (``swap``)."""
    ranked = _ranked(sized, plan).withColumn("_bin", F.floor(F.col("_rank") * BINS))
    drawn = ranked.where(F.col("_rank") < NEVER)
    whole = ranked.groupBy("_source").agg((F.max("target") - F.sum(F.col("_whole") * F.col("_size"))).alias("_open"))
    bins = drawn.groupBy("_source", "_bin").agg(F.sum("_size").alias("_words"))
    so_far = Window.partitionBy("_source").orderBy("_bin")
    same = lambda a, b: a["_source"].eqNullSafe(b["_source"])
    bins = (bins.join(whole, same(bins, whole)).select(bins["*"], "_open")
            .withColumn("_reached", F.sum("_words").over(so_far)).where(F.col("_reached") > F.col("_open"))
            .groupBy(F.col("_source").alias("_of")).agg(F.min(F.struct("_bin", (F.col("_reached") - F.col("_words")).alias("_before"), "_open")).alias("_at")))
    inside = drawn.join(bins, F.col("_source").eqNullSafe(F.col("_of")) & (F.col("_bin") == F.col("_at._bin")))
    order = Window.partitionBy("_source").orderBy("_rank", "_id")
    ends = (inside.withColumn("_reached", F.col("_at._before") + F.sum("_size").over(order))
            .where(F.col("_reached") > F.col("_at._open")).groupBy(F.col("_source").alias("_of")).agg(F.min("_rank").alias("last")))
    # A source without such a document takes all of its documents.
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of").fillna(NEVER, ["last"])
    ranked = _ranked(sized, plan).withColumn("_taken", F.col("_rank") < F.col("last"))
    missing = (ranked.groupBy(F.col("_source").alias("_of")).agg(
        (F.max("target") - F.sum((F.col("_whole") + F.col("_taken").cast("int")) * F.col("_size"))).alias("_missing")))
    change = F.when(F.col("_taken"), -F.col("_size")).otherwise(F.col("_size"))
    left = F.abs(F.col("_missing") - change)
    # A document of a whole rate has no fraction to add.
    swaps = (ranked.join(missing, F.col("_source").eqNullSafe(F.col("_of")))
             .where((F.col("rate") > F.col("_whole")) & (left < F.abs("_missing")))
             .groupBy("_of").agg(F.min(F.struct(left.alias("_left"), "_u")).alias("_best"))
             .select("_of", F.col("_best._u").alias("swap")))
    return cut(plan.join(swaps, F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of"))


def copies(docs: DataFrame, plan: DataFrame, preference: Column | None = None, seed: int = 7) -> DataFrame:
    """Each document as the struct ``row``, with its source's plan, its words
    (``_size``) and how often the mix takes it (``_copies``)."""
    ranked = _ranked(_sized(docs, preference, seed), plan)
    drawn = (F.col("_rank") < F.col("last")) != F.coalesce(F.col("_u") == F.col("swap"), F.lit(False))
    return ranked.withColumn("_copies", F.col("_whole") + drawn.cast("long"))


def mixed(docs: DataFrame, plan: DataFrame, preference: Column | None = None, seed: int = 7) -> DataFrame:
    """The mix: the rows of ``docs``, each as often as it is taken."""
    drawn = copies(docs, plan, preference, seed)
    return (drawn.where("_copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
            .select("row.*"))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Gives the sources, by name and null last, the weights in turn."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))


def by_length() -> Column:
    """A preference for long documents: each doubling of the characters adds as much as the first."""
    return F.greatest(F.lit(1.0), F.floor(F.log2(F.coalesce(F.length("text"), F.lit(0)) + 1)).cast("double"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "source")
    return copies(docs, plan_mix(docs, cycled_weights(docs), preference=by_length()), by_length()).select(
        "row.doc_id", F.col("_size").alias("size"), "source_size", "target",
        (F.col("_copies") * F.col("_size")).alias("taken"))
