from pyspark.sql import functions as F

from shopgrid.llm.fixity import archive, compare_replicas

PAGE = "page_id long, url string, html string, file string, record int"


def test_damage_is_located_and_nothing_else(spark):
    pages = spark.createDataFrame([(i, f"http://example.org/{i}", "text " * (i % 90) * 10, None, 1) for i in range(1000)], PAGE)
    records = archive(pages).cache()
    assert compare_replicas(records, records).count() == 0
    other = records.where("page_id not in (10, 600)").withColumn(
        "record", F.when(F.col("page_id").isin(0, 999), F.concat("record", F.lit(b"!"))).otherwise(F.col("record")))
    place = {(r.file, r.offset): r.page_id for r in records.collect()}
    damage = lambda a, b: {(place[r.file, r.offset], r.damage) for r in compare_replicas(a, b).collect()}
    assert damage(records, other) == {(10, "missing"), (600, "missing"), (0, "changed"), (999, "changed")}
    assert damage(other, records) == {(10, "added"), (600, "added"), (0, "changed"), (999, "changed")}


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (1, None, None, None, None), (None, "u", "x" * 300_000, None, None), (None, None, "", None, None)]
    records = archive(spark.createDataFrame(rows, PAGE)).cache()
    assert records.count() == 4 and records.where("file is null or offset is null or record is null").count() == 0
    none = archive(spark.createDataFrame([], PAGE))
    assert compare_replicas(records, none).count() == records.select("file", "offset").distinct().count()
    assert compare_replicas(none, none).count() == 0
