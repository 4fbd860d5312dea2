"""Recommendations against a search through all rules, and retention of made-up customers."""

import datetime
import random

from pyspark.sql import functions as F

from shopgrid.plans import recommendations
from shopgrid.plans.recommendations import customer_recommendations
from shopgrid.plans.retention import cohort_retention


def test_lists_equal_a_search_through_all_rules(spark):
    rng = random.Random(5)
    products = range(1, 30)
    rules = [(a, c, rng.choice([0.1, 0.2, 0.25, 0.5])) for a in products for c in products if a != c and rng.random() < (0.9 if a == 1 else 0.3)]
    # nearly everyone bought product 1; one customer bought nearly everything
    bought = {(k, p) for k in range(60) for p in rng.sample(products, rng.randint(0, 6)) + [1] * (k > 2)} | {(99, p) for p in range(1, 27)}
    expected = []
    for customer in {k for k, _ in bought}:
        own = {p for k, p in bought if k == customer}
        best = {}
        for a, c, confidence in rules:
            if a in own and c not in own:
                best[c] = min(best.get(c, (0, 0)), (-confidence, a))
        top = sorted(best.items(), key=lambda item: (item[1][0], item[0]))[:5]
        expected += [(customer, c, rank, -worse, a) for rank, (c, (worse, a)) in enumerate(top, 1)]
    fact = spark.createDataFrame(sorted(bought) * 2, "customer_id long, product_id long")
    found = customer_recommendations(fact, spark.createDataFrame(rules, "antecedent long, consequent long, confidence double"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_large_customers_do_not_meet_all_rules(spark, monkeypatch):
    """80 products with a rule each to 200 others make 16,000 offers; a few for each product decide the list."""
    ranked, met = recommendations._ranked, []

    def counted(purchases, offers, n):
        met.append(purchases.agg(F.coalesce(F.sum(F.size(offers)), F.lit(0))).first()[0])
        return ranked(purchases, offers, n)

    monkeypatch.setattr(recommendations, "_ranked", counted)
    rules = [(a, 1000 + c, 1 / (a + c)) for a in range(1, 81) for c in range(200)]
    fact = spark.createDataFrame([(1, a) for a in range(1, 81)], "customer_id long, product_id long")
    found = customer_recommendations(fact, spark.createDataFrame(rules, "antecedent long, consequent long, confidence double"))
    assert sorted(map(tuple, found.collect())) == [(1, 1000 + c, c + 1, 1 / (1 + c), 1) for c in range(5)]
    assert sum(met) <= 80 * 5 + 80


def test_retention_lists_months_without_buyers(spark):
    day = datetime.date
    lines = [(1, day(2024, 1, 31), 10.0), (1, day(2024, 1, 2), 5.0), (2, day(2024, 1, 9), None), (1, day(2024, 4, 1), 2.0), (3, day(2024, 3, 5), 7.0)]
    found = cohort_retention(spark.createDataFrame(lines, "customer_id long, order_date date, revenue double"))
    assert list(map(tuple, found.collect())) == [
        (day(2024, 1, 1), 0, 2, 2, 100.0, 15.0), (day(2024, 1, 1), 1, 2, 0, 0.0, 0.0), (day(2024, 1, 1), 2, 2, 0, 0.0, 0.0),
        (day(2024, 1, 1), 3, 2, 1, 50.0, 2.0), (day(2024, 3, 1), 0, 1, 1, 100.0, 7.0), (day(2024, 3, 1), 1, 1, 0, 0.0, 0.0)]
