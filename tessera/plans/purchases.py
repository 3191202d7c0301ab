"""Customer spending and shared purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import baskets
from tessera.operators.summaries import total_by_key
from tessera.tables import read_table


def customer_spend_totals(spark: SparkSession, tables_dir: str,
                          descending: bool = True) -> DataFrame:
    """Exact total spent per customer (refunds included), largest first, NULL totals last."""
    purchases = read_table(spark, tables_dir, "purchases", "customer_id", "amount")
    totals = total_by_key(purchases, "customer_id", "amount", total_col="total_spent")
    order = F.desc_nulls_last("total_spent") if descending else F.asc_nulls_last("total_spent")
    return totals.orderBy(order, F.asc("customer_id"))


CUSTOMER_SPEND_TOTALS_SQL = """
SELECT customer_id, CAST(sum(CAST(amount AS DECIMAL(18, 2))) AS DECIMAL(18, 2)) AS total_spent
FROM purchases GROUP BY customer_id ORDER BY total_spent DESC NULLS LAST, customer_id
"""


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that customers who bought one item also bought, for pairs that at least 1 % of the customers share.

    Refunds (negative amounts) are no purchases. Codes that differ in surrounding spaces or leading zeros are one item.
    """
    rows = read_table(spark, tables_dir, "purchases").where("amount IS NULL OR amount >= 0")
    return baskets.bought_together(rows.select("customer_id", baskets.item_code(F.col("item_id")).alias("item_id")))


ITEMS_BOUGHT_TOGETHER_SQL = """
WITH p AS (SELECT DISTINCT customer_id AS c, regexp_replace(trim(item_id, ' '), '^0+(.)', '\\1') AS i
           FROM purchases WHERE amount IS NULL OR amount >= 0),
t AS (SELECT count(DISTINCT c) AS total FROM p),
b AS (SELECT i, count(*) AS n FROM p GROUP BY i),
q AS (SELECT x.i AS a, y.i AS o, count(*) AS n FROM p x JOIN p y ON x.c = y.c AND x.i <> y.i GROUP BY x.i, y.i)
SELECT q.a AS item_id, q.o AS other_item_id, q.n AS n_customers, q.n / b.n AS confidence, q.n * t.total / (b.n * r.n) AS lift
FROM q JOIN b ON b.i = q.a JOIN b r ON r.i = q.o, t WHERE 100 * q.n >= t.total
"""
