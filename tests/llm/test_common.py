from pyspark.sql import functions as F

from tidepool.llm.common import likely_among


def test_filter_misses_no_id(spark):
    some = spark.range(0, 200_000, 7).union(spark.createDataFrame([(None,)], "id long"))
    rows = spark.range(200_000).union(spark.createDataFrame([(None,)], "id long"))
    found = rows.where(likely_among(some, F.col("id")))
    assert some.exceptAll(found).count() == 0 and found.count() < 1.01 * some.count()
    assert rows.where(likely_among(some.limit(0), F.col("id"))).count() == 0
