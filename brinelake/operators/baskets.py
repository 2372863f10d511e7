"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brinelake.storage import stored


def products_bought_together(unified: DataFrame, products_per_task: int = 1000) -> DataFrame:
    """Pairs of products that at least one customer has both of: product_a, product_b, customers, lift.

    product_a comes first by code point. `customers` have both, and `lift` is how much more often
    that is than if the two were bought independently. Sales without a customer or a
    product don't count; neither do dates, quantities and repeats.

    The products of a customer who has very many are split into parts of about
    `products_per_task`. Each part meets all of that customer's products in a join key of its own,
    so no task makes all pairs of such a customer.
    """
    owned = stored(unified.where("customer_id is not null and product is not null").select("customer_id", "product").distinct(), "owned")
    everyone = owned.agg(F.count_distinct("customer_id").cast("double")).scalar()
    # Numbered in the order of the names, as pairs of numbers take far less room in a shuffle than pairs of names.
    buyers = owned.groupBy("product").agg(F.count(F.lit(1)).cast("double").alias("buyers")).orderBy("product")
    products = stored(buyers.select(F.monotonically_increasing_id().alias("number"), "product", "buyers"), "products")
    numbered = owned.join(products, "product").select("customer_id", "number")
    parts = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("customer_id")) / products_per_task).cast("int")
    sized = numbered.withColumn("parts", parts)
    first = sized.select("customer_id", F.pmod(F.xxhash64("number"), "parts").cast("int").alias("part"), F.col("number").alias("number_a"))
    second = sized.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("number").alias("number_b"))
    pairs = first.join(second, ["customer_id", "part"]).where("number_a < number_b")
    counted = pairs.groupBy("number_a", "number_b").agg(F.count(F.lit(1)).alias("customers"))
    for side in ("a", "b"):
        named = products.select(*(F.col(c).alias(f"{c}_{side}") for c in products.columns))
        counted = counted.join(named, f"number_{side}")
    lift = F.col("customers") * everyone / (F.col("buyers_a") * F.col("buyers_b"))
    return counted.select("product_a", "product_b", "customers", lift.alias("lift"))
