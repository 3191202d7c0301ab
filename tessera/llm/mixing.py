"""Mix sources to target weights by hash thresholds, without sorting documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
REFINEMENTS = 2


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float,
                   most_repeats: int) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    `sizes` has one row per source (source, source_size). Sources in code-point order, NULL
    last, get `weights` in turn, repeating. Together they share `share` times all words by
    weight; a source gives at most `most_repeats` times its words, and what it cannot give
    goes to the others by weight. The level that satisfies this is found from running sums over
    the sources, ordered by how early each reaches its limit.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    each = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.withColumn("place", F.row_number().over(order) - 1)
              .withColumn("weight", F.get(each, F.col("place") % len(weights)))
              .withColumn("most", F.col("source_size") * float(most_repeats)))
    full_at = F.col("most") / F.col("weight")
    filled = Window.orderBy(full_at, "place")
    everything = Window.partitionBy()
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (ranked
              .withColumn("budget", F.sum("source_size").over(everything) * float(share))
              .withColumn("capped", F.coalesce(F.sum("most").over(before), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(
                  filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
              # Words per unit of weight if exactly the sources before this one are at their limit.
              .withColumn("level", (F.col("budget") - F.col("capped")) / F.col("open")))
    # Past the first source below its limit the levels only fall, so the largest is the right one.
    level = F.max(F.when(F.col("level") <= full_at, F.col("level"))).over(everything)
    return (ranked.withColumn("level", level)
            .select("source", "source_size",
                    F.least(F.col("most"), F.coalesce(F.col("level") * F.col("weight"), F.col("most")))
                    .alias("target")))


def _draw(seed: str) -> Column:
    """A document's fixed place among those of its source."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - BUCKET_BITS * (REFINEMENTS + 1))


def _copies(most_repeats: int) -> Column:
    return F.col("whole") + F.when((F.col("draw") < F.col("threshold"))
                                   & (F.col("whole") < most_repeats), 1).otherwise(0)


def thresholds(spark: SparkSession, rows: DataFrame, weights=(3, 1, 2), share: float = 1.5,
               most_repeats: int = 2) -> DataFrame:
    """Per source, the hash below which documents are taken once more than `whole` times.

    `rows` has (source, size, draw) of all documents; `draw` is a document's fixed hash. A source whose
    target is r times its words takes each document floor(r) times, and once more those with a hash
    below the source's threshold. The threshold comes from sums of words by source and leading hash bits: the bucket in which the
    remaining budget runs out is split by the next bits, `REFINEMENTS` times, so no documents are
    sorted and only bucket sums are gathered. A larger budget has a higher threshold, so it keeps
    all that a smaller one takes. `rest` words are still to be taken from the `edge` words of the
    document whose hash is the threshold itself.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(spark, source_targets(sizes, list(weights), share, most_repeats), "mix-targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select(
        F.col("source").alias("of"), "source_size", "target", whole.cast("int").alias("whole"),
        (F.col("target") - whole * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("threshold"))
    for step in range(REFINEMENTS + 1):
        width = 1 << (BUCKET_BITS * (REFINEMENTS - step))
        inside = rows.withColumn("of", F.col("source"))
        if step:
            inside = (rows.join(state, F.col("source").eqNullSafe(F.col("of")))
                      .where((F.col("draw") >= F.col("threshold"))
                             & (F.col("draw") < F.col("threshold") + width * (1 << BUCKET_BITS))))
        buckets = (inside.groupBy("of", F.floor(F.col("draw") / width).alias("bucket"))
                   .agg(F.sum("size").alias("words")))
        running = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        # Buckets that fit the rest whole are taken; the first that doesn't is the boundary.
        joined = (buckets.withColumn("running", running).withColumnRenamed("of", "bucket_of")
                  .join(state, F.col("bucket_of").eqNullSafe(F.col("of")), "right"))
        fits = F.col("running") <= F.col("rest")
        state = saved(spark, joined.groupBy("of", "source_size", "target", "whole", "rest", "threshold").agg(
            F.max(F.when(fits, F.col("running"))).alias("used"),
            F.min(F.when(~fits, F.col("bucket"))).alias("boundary"),
            F.max("bucket").alias("last"),
            F.min(F.when(~fits, F.col("running"))).alias("next")).select(
                "of", "source_size", "target", "whole",
                (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"),
                F.coalesce(F.col("boundary") * width, (F.col("last") + 1) * width,
                           F.col("threshold")).alias("threshold"),
                # The last bucket holds one document, or several with equal hashes.
                (F.col("next") - F.coalesce("used", F.lit(0))).alias("edge")), "mix-step")
    return state


def mix(spark: SparkSession, docs: DataFrame, most_repeats: int = 2, seed: str = "mix", **options) -> DataFrame:
    """Words that the mix takes from each document: (doc_id, size, source_size, target, taken, source).

    Sizes are in words; see `source_targets` for targets and `thresholds` for the choice of documents.
    One document of a source, at its threshold, is taken in part, so that the source meets its target.
    NULL texts have no words. NULL sources form one source. Copies of a row share its fate.
    """
    rows = saved(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                    _draw(seed).alias("draw")), "mix-sizes")
    chosen = thresholds(spark, rows, most_repeats=most_repeats, **options)
    part = F.when((F.col("draw") == F.col("threshold")) & (F.col("edge") > 0),
                  F.round(F.col("size") * F.least(F.lit(1.0), F.col("rest") / F.col("edge"))).cast("long")).otherwise(0)
    return (rows.join(chosen, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target",
                    (_copies(most_repeats) * F.col("size") + part).alias("taken"), "source"))


def mixed(spark: SparkSession, docs: DataFrame, most_repeats: int = 2, seed: str = "mix", **options) -> DataFrame:
    """The rows of `docs` that the mix takes, as often as it takes them, numbered in `copy` from 1.

    Documents stay whole: the one at a source's threshold is taken if that brings the source nearer to its target.
    Only the thresholds are joined to the documents, so texts are not shuffled.
    """
    rows = saved(spark, docs.select("source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")),
                 "mix-sizes")
    nearer = F.when(F.col("edge") < 2 * F.col("rest"), 1).otherwise(0)
    chosen = thresholds(spark, rows, most_repeats=most_repeats, **options).select(
        "of", "whole", (F.col("threshold") + nearer).alias("threshold"))
    columns = [c for c in docs.columns if c not in ("copy", "draw", "of", "whole", "threshold")]
    taken = docs.select(*columns).withColumn("draw", _draw(seed)).join(chosen, F.col("source").eqNullSafe(F.col("of")))
    copies = _copies(most_repeats).cast("int")
    return (taken.select(*columns, copies.alias("copies")).where("copies > 0")
            .select(*columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")))
