"""Row rules and the valid / quarantine split on small hand-built tables."""

from shopledger.operators import quality

LINES = "order_item_id long, order_id long, product_id long, quantity int, price decimal(10,2)"


def test_key_copies_and_references(spark):
    lines = spark.createDataFrame(
        [
            (1, 1, 1, 2, None),
            (1, 1, 1, 2, None),  # an exact copy collapses into the row above
            (1, 1, 1, 3, None),  # same key, different row: a key clash
            (None, 1, 1, 1, None),
            (None, 1, 1, 1, None),
            (2, 5, 1, 1, None),  # order 5 does not exist
            (3, 1, 1, 0, None),  # quantity must be positive
            (4, 1, 1, 1, None),
        ],
        LINES,
    )
    db = {
        "store_orders": spark.createDataFrame([(1,)], "order_id long"),
        "products": spark.createDataFrame([(1,)], "product_id long"),
    }
    valid, quarantined = quality.split_valid("order_lines", lines, db)
    assert valid.columns == lines.columns
    assert [r.order_item_id for r in valid.collect()] == [4]
    got = sorted(((r.row_key, tuple(r.rules)) for r in quarantined.collect()), key=str)
    want = [
        ("1", ("primary_key:order_item_id",)),
        ("1", ("primary_key:order_item_id",)),
        (None, ("primary_key:order_item_id",)),
        ("2", ("foreign_key:order_id",)),
        ("3", ("range:quantity",)),
    ]
    assert got == sorted(want, key=str)


def test_rows_stay_where_they_lie_when_little_is_broken(spark):
    """Only ids are shuffled to find copies and missing parents, even of a large parent table."""
    payments = spark.range(1000).selectExpr(
        "id AS payment_id", "id * 30 AS order_id", "CAST(1 AS decimal(10,2)) AS amount", "'Card' AS payment_method", "DATE'2024-05-01' AS payment_date")
    db = {"store_orders": spark.range(29_000).withColumnRenamed("id", "order_id")}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8000")  # bytes: less than the orders' ids take
    try:
        valid, quarantined = quality.split_valid("payments", payments, db)
        for part in (valid, quarantined):
            plan = part._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan
            assert "Exchange hashpartitioning" not in plan
        assert valid.count() == 967
        assert sorted(int(r.row_key) for r in quarantined.collect()) == list(range(967, 1000))
        assert {tuple(r.rules) for r in quarantined.collect()} == {("foreign_key:order_id",)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_copies_without_a_key_collapse_too(spark):
    lines = spark.createDataFrame([(None, 1, 1, 1, None)] * 3 + [(7, 1, 1, 1, None)], LINES)
    assert quality.collapse_copies("order_lines", lines).count() == 2
    sales = spark.createDataFrame([(1, "January", None)] * 2, "store_id long, month string, total_sales decimal(10,2)")
    assert quality.collapse_copies("monthly_sales", sales).count() == 1
