import pytest

from shopgrid import session
from shopgrid.plans.products import product_totals
from shopgrid.plans.star import distinct_rows

SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def fitted(spark, monkeypatch):
    """A session whose shuffles are fitted to 400 rows, 10 in each partition."""
    monkeypatch.setattr(session, "PARTITION_ROWS", 10)
    session.fit_shuffles(spark, 400)
    yield spark
    spark.conf.unset(SETTING)


def test_partitions_grow_with_the_table_and_never_shrink(fitted):
    assert fitted.conf.get(SETTING) == "40"
    session.fit_shuffles(fitted, 30)
    assert fitted.conf.get(SETTING) == "40"
    session.fit_shuffles(fitted, 401)
    assert fitted.conf.get(SETTING) == "41"


def test_lines_are_dealt_out_by_the_size_of_their_table(fitted):
    lines = fitted.range(400).selectExpr("id % 390 as order_id", "id % 7 as product_id", "1 as quantity", "2.5 as revenue", "1.5 as cost", "1.0 as profit")
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (distinct_rows(lines), product_totals(lines))]
    assert all(", 40), REPARTITION_BY_COL" in plan for plan in plans)
    assert product_totals(lines).count() == 7
