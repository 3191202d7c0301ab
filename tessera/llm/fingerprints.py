"""Fingerprint documents by consistent weighted sampling, with SQL functions only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
STEPS = 4096  # equally likely values that stand for a gamma distribution
NO_WORD = -2000.0  # log weight of the empty string, so low that any word is picked before it
DIGITS = 4  # hexadecimal digits of a sample in the fingerprint


def gamma_values(steps: int = STEPS) -> np.ndarray:
    """Values of a Gamma(2, 1) variable that split its probability evenly: solutions x of (1 + x) exp(-x) = 1 - u."""
    u = (np.arange(steps) + 0.5) / steps
    low, high = np.zeros(steps), np.full(steps, 64.0)
    for _ in range(60):
        x = (low + high) / 2
        below = (1 + x) * np.exp(-x) > 1 - u
        low, high = np.where(below, x, low), np.where(below, high, x)
    return x


def _sample(h: Column, log_weight: Column, gamma: Column, log_gamma: Column) -> Column:
    """One term's bid to be a sample, as a number whose lower half names the term and its weight level.

    The hash `h` of term and sample number draws r and c from Gamma(2, 1) and b from 0 to 1. The level is
    t = floor(ln w / r + b), and the term with the least c exp(-r (t - b + 1)) is the sample. The upper half holds
    the logarithm of that.
    """
    r = F.get(gamma, h.bitwiseAND(STEPS - 1).cast("int"))
    log_c = F.get(log_gamma, F.shiftrightunsigned(h, 12).bitwiseAND(STEPS - 1).cast("int"))
    b = F.shiftrightunsigned(h, 40) / F.lit(float(1 << 24))
    level = F.floor(log_weight / r + b)
    bid = ((log_c - r * (level - b + 1) + 4096) * F.lit(float(1 << 18))).cast("long")
    name = F.xxhash64(h, level).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(bid, 32).bitwiseOR(name)


def fingerprints(docs: DataFrame, keep: list[str], samples: int = 64, dealt_by: str | None = None) -> DataFrame:
    """Columns `keep` of each row beside the `fingerprint` of its whole text.

    A text's terms are its lower-cased words (runs of characters other than ASCII white space), weighted by how often
    they occur. Each of the `samples` (an even number) picks one term and weight level, so that two texts pick alike
    with a probability that equals the generalised Jaccard similarity of their weights: the sum of the lesser weights
    over the sum of the greater ones. Equal texts have equal fingerprints. NULL texts are empty. Texts without
    words are like each other, but like no other text. Repeated rows are returned each time.

    Texts are shuffled once, by a hash of themselves and `keep`; all sums then stay where the text is. No group is larger
    than one text. A task holds the words of one text at a time, beside the samples of all its texts. `dealt_by` may name a
    column of `keep` by whose hash Spark has dealt the rows to partitions already, as a window or join does; then nothing is
    shuffled. All sums are grouped by `keep`, so it should be short.
    """
    gamma = gamma_values()
    values, logs = F.lit(gamma), F.lit(np.log(gamma))
    keys = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(k) for c, k in zip(keep, keys)],
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = [*keys, "row"]
    if dealt_by is None:
        own.append("deal")
        rows = rows.withColumn("deal", F.xxhash64(*rows.columns)).repartition("deal")
    # Numbers need to differ within a task only, as no row leaves it from here on.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    # Words are counted inside their row: in sorted order, the ends of the runs of equal words give how often each occurs.
    words = rows.select(*own, F.sort_array(F.transform(F.split(F.lower("text"), SPACE), lambda w: F.xxhash64(w))).alias("words"))
    ends = words.withColumn("ends", F.filter(F.sequence(F.lit(1), F.size("words")),
                                             lambda i: ~F.get("words", i - 1).eqNullSafe(F.get("words", i))))
    counts = F.transform("ends", lambda end, i: F.struct(F.col("words")[end - 1].alias("term"),
                                                         (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).alias("n")))
    terms = ends.select(*own, F.inline(counts)).withColumn("log_weight", F.when(
        F.col("term") == F.xxhash64(F.lit("")), NO_WORD).otherwise(F.ln(F.col("n").cast("double"))))
    pairs = terms.withColumn("pair", F.explode(F.sequence(F.lit(0), F.lit(samples - 2), F.lit(2))))
    bids = [_sample(F.xxhash64("term", F.col("pair") + i), F.col("log_weight"), values, logs) for i in (0, 1)]
    picked = pairs.groupBy(*own, "pair").agg(F.min(bids[0]).alias("a"), F.min(bids[1]).alias("b"))

    def digits(name: str) -> Column:
        return F.lower(F.lpad(F.hex(F.col(name).bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0"))

    printed = picked.select(*own, F.struct("pair", F.concat(digits("a"), digits("b")).alias("name")).alias("name"))
    joined = F.concat_ws("", F.transform(F.array_sort(F.collect_list("name")), lambda s: s["name"]))
    return printed.groupBy(*own).agg(joined.alias("fingerprint")).select(
        *[F.col(k).alias(c) for c, k in zip(keep, keys)], "fingerprint")


def likeness(a: Column, b: Column) -> Column:
    """Share of samples that two fingerprints have in common (0 to 1)."""
    count = F.greatest(F.length(a), F.length(b)) / DIGITS
    places = F.sequence(F.lit(0), count.cast("int") - 1)
    same = F.filter(places, lambda i: F.substring(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / count
