from tests.test_plans import plan_text
from tidemark.plans import erasure
from tidemark.plans.erasure import blank_customers, remove_customers


def test_only_requested_customers_are_erased(spark):
    """Made-up customers; NULL ids match no request, repeated ones count each time."""
    rows = spark.createDataFrame(
        [(1, "Ann", 5), (1, "Ann", 5), (2, "Bo", 6), (None, None, 7), (3, "Cy", 8)],
        "customer_id bigint, first_name string, order_total int")
    requests = spark.createDataFrame([(1,), (1,), (None,), (9,)], "customer_id bigint")
    kept = sorted(map(tuple, remove_customers(rows, requests).collect()), key=str)
    assert kept == [(2, "Bo", 6), (3, "Cy", 8), (None, None, 7)]
    blanked = sorted(map(tuple, blank_customers(rows, requests).collect()), key=lambda r: r[2])
    assert blanked == [(None, None, 5), (None, None, 5), (2, "Bo", 6), (None, None, 7),
                       (3, "Cy", 8)]


def test_stored_tables_stay_in_place_for_few_requests(spark, monkeypatch):
    """A few requests out of a long list of made-up customers: no stored row is shuffled."""
    plans = []

    def published(df, name):
        plans.append(plan_text(df))
        return df

    monkeypatch.setattr(erasure, "publish_table", published)
    customers = spark.range(300_000).withColumnRenamed("id", "customer_id")
    customers.selectExpr("customer_id", "'Ann' AS first_name").createOrReplaceTempView("known")
    customers.selectExpr("nullif(customer_id, 7) AS customer_id").createOrReplaceTempView("bought")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    try:
        report = erasure.forget_customers(
            spark, customers.filter("customer_id % 3000 = 0"), ["known"], ["bought"])
        assert sorted(map(tuple, report.collect())) == [
            ("bought", 300_000, 0, 100), ("known", 299_900, 100, 0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(plans) == 2
    assert all("BroadcastHashJoin" in p and "SortMergeJoin" not in p for p in plans)
