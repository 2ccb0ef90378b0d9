"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import stored

BLOCK = 512  # products of one customer that are paired in one group


def common_customers(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """product_a < product_b and the number of customers who bought both, for pairs with any.

    ``bought`` has each (customer_id, product_id) once.  The products of a customer
    are dealt into blocks and paired block by block, so that a customer who bought
    the whole catalogue is the work of many tasks.  Pairs are added up before they move.
    """
    blocks = bought.groupBy("customer_id").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks")).filter(
        "blocks > 1")
    dealt = (bought.join(blocks, "customer_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    left = dealt.select("customer_id", F.col("product_id").alias("x"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("customer_id", F.col("product_id").alias("y"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    pairs = left.join(right, ["customer_id", "i", "j"]).filter((F.col("i") < F.col("j")) | (F.col("x") < F.col("y")))
    return pairs.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(
        F.count("*").alias("common_customers"))


def product_affinity(fact: DataFrame, partners: int = 10, block: int = BLOCK) -> DataFrame:
    """The ``partners`` most similar other products of each product, by the cosine of their customers.

    Orders without a customer or product do not count.  Equal similarities rank by
    product id; they are compared as exact fractions, for up to a billion
    customers of a product.
    """
    bought = stored(fact.select("customer_id", "product_id").dropna().distinct(), "bought-products")
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    of = lambda side: buyers.select(F.col("product_id").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}"))
    counted = common_customers(bought, block).join(of("a"), "product_a").join(of("b"), "product_b")
    way = lambda one, other: F.struct(F.col(f"product_{one}").alias("product_id"), F.col(f"product_{other}").alias("other_product_id"),
                                      F.col(f"buyers_{other}").alias("other_buyers"))
    both = counted.select("common_customers", (F.col("common_customers") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("similarity"),
                          F.explode(F.array(way("a", "b"), way("b", "a"))).alias("of")).select("*", "of.*")
    # For one product, similarity grows with common_customers squared over the other's buyers.
    whole = F.col("common_customers").cast("decimal(10,0)")
    exact = (whole * whole * F.lit(10 ** 18).cast("decimal(19,0)")).cast("decimal(38,0)") / F.col("other_buyers").cast("decimal(10,0)")
    best = Window.partitionBy("product_id").orderBy(F.desc("closeness"), "other_product_id")
    return (both.withColumn("closeness", exact).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= partners)
            .select("product_id", "rank", "other_product_id", "common_customers", F.least(F.lit(1.0), "similarity").alias("similarity")))
