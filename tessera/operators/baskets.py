"""Find items that the same customers buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def item_code(raw: Column) -> Column:
    """An item code without surrounding spaces and leading zeros; a code of zeros is '0'."""
    return F.regexp_replace(F.trim(raw), "^0+(?=.)", "")


def bought_together(baskets: DataFrame, least_share: float = 0.01) -> DataFrame:
    """Ordered pairs of different items that enough customers bought both of: (item_id, other_item_id, n_customers, confidence, lift).

    `baskets` has (customer_id, item_id) rows; repeats don't matter. A pair counts if at least the share `least_share` of all
    customers bought both. Confidence is the share of an item's buyers who also bought the other item, and lift is how many
    times the usual share that is.

    A pair can't be more frequent than its items, so rare items are dropped before customers' items are paired. At most
    1 / `least_share` times as many items as an average customer buys remain, which bounds the pairs of the busiest one.
    """
    bought = baskets.select("customer_id", "item_id").where("customer_id IS NOT NULL AND item_id IS NOT NULL").distinct()
    n_all = baskets.select(F.count_distinct("customer_id")).first()[0]
    least = least_share * n_all * (1 - 1e-12)
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers")).where(F.col("buyers") >= least)
    own = (bought.join(buyers, "item_id", "left_semi").groupBy("customer_id")
           .agg(F.array_sort(F.collect_list("item_id")).alias("items")))
    first = own.select("items", F.posexplode("items").alias("place", "a"))
    pairs = first.select("a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_customers")).where(F.col("n_customers") >= least)
    both = counts.select("n_customers", F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
                                                          F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"))))
                         .alias("pair")).select("pair.*", "n_customers")
    others = buyers.select(F.col("item_id").alias("other_item_id"), F.col("buyers").alias("other_buyers"))
    confidence = F.col("n_customers") / F.col("buyers")
    return both.join(buyers, "item_id").join(others, "other_item_id").select(
        "item_id", "other_item_id", "n_customers", confidence.alias("confidence"),
        (F.col("n_customers") * F.lit(float(n_all)) / (F.col("buyers") * F.col("other_buyers"))).alias("lift"))
