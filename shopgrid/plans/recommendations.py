"""Cross-selling lists: products that association rules suggest and a customer never bought."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Products on each customer's list.
LIST_LENGTH = 5
#: Stands for a purchase among the offers; no confidence is as good.
BOUGHT = -2.0


def _ranked(purchases: DataFrame, offers: Column, n: int) -> DataFrame:
    """The n best offers for each customer that are not among the purchases, and the first rule not looked at.

    ``offers`` are the rules that each purchase brings in, best first. The
    purchase itself goes with them, so that one grouping both finds the best rule
    for each product and tells what the customer has. Customers with nothing to
    offer keep one row with the rank null.
    """
    own = F.struct(F.lit(BOUGHT).alias("worse"), F.col("because_of").alias("product_id"))
    each = purchases.select("customer_id", "because_of", F.get("rules", F.size(offers)).alias("after"), F.explode(F.concat(F.array(own), offers)).alias("rule"))
    after = F.when(F.col("rule.worse") == BOUGHT, F.col("after"))
    # one shuffle for the grouping and the ranks; a customer has at most a few rows for each product
    products = (each.select("customer_id", "rule.product_id", "rule.worse", "because_of", after.alias("after")).repartition("customer_id")
                .groupBy("customer_id", "product_id").agg(F.min(F.struct("worse", "because_of")).alias("top"), F.min("after").alias("after"))
                .select("customer_id", "product_id", "top.*", "after"))
    customer = Window.partitionBy("customer_id")
    fresh = F.col("worse") > BOUGHT
    place = F.row_number().over(customer.orderBy(~fresh, "worse", "product_id"))
    return (products.withColumn("after", F.min("after").over(customer)).withColumn("place", place)
            .filter((fresh & (F.col("place") <= n)) | (F.col("place") == 1)).withColumn("rank", F.when(fresh, F.col("place"))))


def customer_recommendations(fact: DataFrame, rules: DataFrame, n: int = LIST_LENGTH) -> DataFrame:
    """The n best products for each customer, by the highest confidence of a rule from a product they bought.

    Each purchase first meets only the n best rules of its product. A list is
    final if it is full and its last product comes before every rule not looked
    at. The other customers' purchases then meet all rules that can still enter
    their list: those up to its last product, and never more than the
    customer's products and n allow, as only so many suggest nothing new. This
    loses nothing, and neither customers with very many products nor products
    with very many rules multiply each other.
    """
    bought = fact.select("customer_id", F.col("product_id").alias("because_of")).dropna().distinct()
    # best first, ties by the suggested product
    order = F.struct((-F.col("confidence")).alias("worse"), F.col("consequent").alias("product_id"))
    best = rules.groupBy(F.col("antecedent").alias("because_of")).agg(F.sort_array(F.collect_list(order)).alias("rules"))
    none = F.array().cast("array<struct<worse:double,product_id:bigint>>")

    def met(purchases: DataFrame) -> DataFrame:
        return purchases.join(best, "because_of", "left").withColumn("rules", F.coalesce("rules", none))

    first = _ranked(met(bought), F.slice("rules", 1, n), n).persist(StorageLevel.DISK_ONLY)
    last = F.max(F.when(F.col("rank") == n, F.struct("worse", "product_id"))).alias("last")
    unsure = (first.groupBy("customer_id").agg(last, F.first("after").alias("after"))
              .filter(F.col("after").isNotNull() & (F.col("last").isNull() | (F.col("after") <= F.col("last")))).select("customer_id", "last"))
    again = bought.join(unsure, "customer_id").withColumn("products", F.count(F.lit(1)).over(Window.partitionBy("customer_id")).cast("int"))
    useful = F.filter(F.slice("rules", F.lit(1), F.col("products") + (n - 1)), lambda rule: F.col("last").isNull() | (rule <= F.col("last")))
    second = _ranked(met(again), useful, n)
    lists = first.join(unsure, "customer_id", "left_anti").unionByName(second)
    return lists.filter("rank is not null").select("customer_id", "product_id", "rank", (-F.col("worse")).alias("score"), "because_of")
