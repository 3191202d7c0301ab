"""Find documents that share passages with a benchmark, by winnowed fingerprints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.texts import saved

# Letters, digits and everything beyond ASCII, once A-Z are lower-case.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order, A-Z lower-cased; NULL for NULL."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0))


def _let(name: str, value: str, body: str) -> str:
    """SQL for `body` with `value` computed once and called `name` in it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _at(array: str, first: int, last: int) -> str:
    return ", ".join(f"{array}[i + {j}]" for j in range(first, last + 1))


def passages(rows: DataFrame, window: int, gram: int) -> DataFrame:
    """Winnowed fingerprints of texts of at least `window` words: (id, print, start, keys).

    Every window of `window` words is represented by the smallest hash among its `gram`-word
    sequences. Successive windows with the same smallest hash form one row: `start` is the first
    window's position, and `keys` identifies each window by the hashes of its first and last
    `gram` words, which together cover it.
    """
    reach = window - gram
    grams = f"transform(sequence(0, size(h) - {gram}), i -> xxhash64({_at('h', 0, gram - 1)}))"
    least = f"transform(sequence(0, size(g) - {reach + 1}), i -> least({_at('g', 0, reach)}))"
    changes = "filter(sequence(0, size(m) - 1), i -> i = 0 OR m[i] <> m[i - 1])"
    runs = (f"transform(s, (start, nth) -> struct(m[start] AS print, start, "
            f"slice(g, start + 1, coalesce(get(s, nth + 1), size(m)) - start + {reach}) AS run))")
    # One expression: Spark would copy separate columns into inferred filters and recompute them.
    found = _let("h", "transform(words, w -> xxhash64(w))", "if(size(h) < %d, null, %s)" % (
        window, _let("g", grams, _let("m", least, _let("s", changes, runs)))))
    return rows.select("id", F.expr(found).alias("runs")).selectExpr("id", "inline_outer(runs)")


def _windows(found: DataFrame, reach: int) -> DataFrame:
    """One row per window in a fingerprint's run: (id, start, first, last)."""
    return (found.select("id", "start", "run", F.explode_outer(F.expr(f"sequence(0, size(run) - {reach + 1})")).alias("i"))
            .select("id", (F.col("start") + F.col("i")).alias("start"), F.expr("run[i]").alias("first"),
                    F.expr(f"run[i + {reach}]").alias("last")))


def _short_hits(docs: DataFrame, short: DataFrame) -> DataFrame:
    """Occurrences of items shorter than a window: (id, start, length, item_id).

    An item is looked up by its longest word (on ties the first), then compared in full.
    """
    longest = "array_position(transform(words, w -> length(w)), array_max(transform(words, w -> length(w))))"
    anchored = short.select("item_id", F.col("words").alias("item"), F.expr(f"cast({longest} - 1 as int)").alias("at"))
    anchored = anchored.withColumn("anchor", F.expr("item[at]"))
    places = docs.select("id", "words", F.posexplode("words").alias("pos", "word"))
    near = F.expr("slice(words, greatest(pos - 8, 0) + 1, 17)")  # all that an item of 9 words can reach
    placed = places.select("id", "pos", "word", near.alias("near"))
    return (placed.join(anchored, F.col("word") == F.col("anchor"))
            .withColumn("from", F.expr("pos - at"))
            .where("from >= 0 AND slice(near, from - greatest(pos - 8, 0) + 1, size(item)) = item")
            .select("id", F.col("from").alias("start"), F.size("item").alias("length"), "item_id"))


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  gram: int = 6) -> DataFrame:
    """Words of each document that also stand in a benchmark item, at least `window` in a row.

    Returns (doc_id, n_words, n_hit, n_items, items, contaminated): words in the document, words
    inside any shared passage, items that share one, and their ids sorted as strings. An item of
    fewer words counts where it occurs whole.

    Fingerprints of documents are looked up among those of the benchmark; as both pick the
    same hash from equal windows, no shared passage is missed. Each hit is then extended to
    the windows it stands for, which are compared on all their words (by two 64-bit hashes).
    NULL and empty texts have no words. Repeated rows with one doc_id are counted as one text.
    """
    reach = window - gram
    items = benchmark.select(F.col("item_id").alias("id"), words(F.col("text")).alias("words"))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text"))
    tokens = texts.select("id", words(F.col("text")).alias("words"))

    item_prints = saved(spark, passages(items, window, gram).where("print IS NOT NULL"), "benchmark-prints")
    prints = saved(spark, item_prints.select("print").distinct(), "benchmark-print-set")
    item_windows = saved(spark, _windows(item_prints, reach).select("first", "last", F.col("id").alias("item_id"))
                         .distinct(), "benchmark-windows")
    found = saved(spark, _windows(passages(tokens, window, gram).join(prints, "print", "left_semi"), reach),
                  "shared-prints")
    hits = (found.join(item_windows, ["first", "last"])
            .select("id", "start", F.lit(window).alias("length"), "item_id"))
    short = saved(spark, items.where((F.size("words") > 0) & (F.size("words") < window))
                  .select(F.col("id").alias("item_id"), "words"), "benchmark-short")
    if not short.isEmpty():
        hits = hits.unionByName(_short_hits(tokens, short))
    hits = saved(spark, hits, "benchmark-hits")

    # Words covered: each occurrence adds what lies beyond the furthest end before it.
    spans = hits.groupBy("id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest(F.coalesce(F.max("end").over(before), F.lit(0)), F.col("start"))
    covered = (spans.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
               .groupBy("id").agg(F.sum("new").alias("n_hit")))
    named = (hits.select("id", "item_id").distinct().groupBy("id")
             .agg(F.sort_array(F.collect_list(F.col("item_id").cast("string"))).alias("items")))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD.replace(r"\x60", r"\x40\x5B-\x60"))), F.lit(0))
    counted = texts.select("id", n_words.cast("long").alias("n_words"))
    per_doc = covered.join(named, "id")
    return (counted.join(per_doc, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))
