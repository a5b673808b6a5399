"""Validating and applying uploaded order-line workbooks, one workbook at a time.

Workbooks apply in (modification_time, path) order and each is all or nothing.
Most rules concern one workbook alone (unknown header columns, unreadable
cells, NULL or repeated item ids, unknown orders or products, bad quantities or
prices, item ids already stored) and are checked for all workbooks at once.
Two rules link a workbook to earlier ones: its item ids may not appear in an
earlier *accepted* workbook, and its lines draw on stock left by earlier
accepted workbooks. Those are decided in rounds over the still-undecided
workbooks:

* a workbook passes for sure when it passes even if every earlier undecided
  workbook were accepted (most stock drawn, most ids taken);
* it fails for sure when it fails even if only the already accepted ones count;
* otherwise it waits for the next round.

The earliest undecided workbook is always decided, and in practice nearly all
are decided in the first round. Quantities are positive once the per-workbook
rules pass, so a workbook's lines for one product pass the in-order stock guard
exactly when their total fits in the stock that remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.functions.dealing import deal
from shopledger.functions.ids import sequential_ids
from shopledger.functions.prefix import running_total
from shopledger.session import checkpoint_dir
from shopledger.sources.tables import stage


def workbook_order(workbooks: DataFrame) -> DataFrame:
    """path -> rank (1, 2, ...) in (modification_time, path) order.

    Ranks come from range-partitioned sequential ids, so even a very long file
    list is numbered without a single-partition window."""
    return sequential_ids(workbooks.select("path", "modification_time"), ["modification_time", "path"], "rank").select(
        "path", "rank"
    )


def static_reasons(decoded: DataFrame, order_lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per workbook path: the array of reasons that refuse it on its own."""
    d = decoded
    is_line = F.col("row_number").isNotNull()  # else it stands for a header without lines
    line_reasons = F.array(
        F.when(F.size("unknown_columns") > 0, F.lit("unknown_column")),
        F.when(F.col("bad_cells") > 0, F.lit("unreadable_cell")),
        F.when(is_line & F.col("order_item_id").isNull(), F.lit("null_order_item_id")),
        F.when(is_line & (F.col("quantity").isNull() | (F.col("quantity") <= 0)), F.lit("bad_quantity")),
        F.when(F.col("price") < 0, F.lit("negative_price")),
    )
    own = d.select("path", F.filter(line_reasons, lambda x: x.isNotNull()).alias("_r"))
    dup_in_file = (
        d.filter(F.col("order_item_id").isNotNull())
        .groupBy("path", "order_item_id")
        .count()
        .filter(F.col("count") > 1)
        .select("path", F.array(F.lit("repeated_order_item_id")).alias("_r"))
    )
    # the few ids of the workbooks look for themselves among all stored lines, not the other way round
    claimed = stage(d.select("order_item_id").distinct(), "claimed_ids")
    taken = deal(order_lines.select("order_item_id"), "order_item_id").join(claimed, "order_item_id", "left_semi").distinct()
    stored = d.join(taken, "order_item_id", "left_semi").select(
        "path", F.array(F.lit("order_item_id_exists")).alias("_r")
    )
    no_order = (
        d.filter(F.col("order_id").isNotNull())
        .join(orders.select("order_id"), "order_id", "left_anti")
        .select("path", F.array(F.lit("unknown_order")).alias("_r"))
    )
    no_product = (
        d.filter(F.col("product_id").isNotNull())
        .join(products.select("product_id"), "product_id", "left_anti")
        .select("path", F.array(F.lit("unknown_product")).alias("_r"))
    )
    allr = own.unionByName(dup_in_file).unionByName(stored).unionByName(no_order).unionByName(no_product)
    # One row per (path, reason) before grouping: a workbook's group holds at
    # most the handful of reason labels, however many lines it has.
    return (
        allr.select("path", F.explode("_r").alias("_reason"))
        .distinct()
        .groupBy("path")
        .agg(F.array_sort(F.collect_set("_reason")).alias("reasons"))
    )


def decide_workbooks(
    workbooks: DataFrame,
    decoded: DataFrame,
    order_lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """(path, rank, line_count, accepted, reasons) for every workbook. ``decoded`` comes
    from ``decode_with_headers``, so that headers without lines are judged too."""
    spark = workbooks.sparkSession
    checkpoint_dir(spark)
    ranks = workbook_order(workbooks)
    counts = decoded.groupBy("path").agg(F.count("row_number").cast("int").alias("line_count"))
    static = static_reasons(decoded, order_lines, orders, products)
    base = (
        ranks.join(counts, "path", "left")
        .join(static, "path", "left")
        .select(
            "path",
            "rank",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
            F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
        )
        .checkpoint()
    )
    stock = products.select("product_id", "stock")
    usage = (
        decoded.join(ranks, "path")
        .groupBy("rank", "product_id")
        .agg(F.sum("quantity").cast("long").alias("qty"))
        .join(stock, "product_id", "left")
        .join(base.filter(F.size("reasons") == 0).select("rank"), "rank", "left_semi")
        .checkpoint()
    )
    ids = (
        decoded.join(ranks, "path")
        .select("rank", "order_item_id")
        .join(base.filter(F.size("reasons") == 0).select("rank"), "rank", "left_semi")
        .distinct()
        .checkpoint()
    )
    # status: None undecided, True accepted, False refused
    status = base.select("rank", F.when(F.size("reasons") > 0, F.lit(False)).alias("accepted"), "reasons").checkpoint()
    while True:  # each round decides at least the first open workbook
        open_ranks = status.filter(F.col("accepted").isNull() | F.col("accepted")).select("rank", "accepted")
        if status.filter(F.col("accepted").isNull()).isEmpty():
            break
        u = usage.join(open_ranks, "rank", "inner")
        u = u.withColumn("_all", F.col("qty")).withColumn("_acc", F.when(F.col("accepted"), F.col("qty")).otherwise(0))
        u = running_total(u, "product_id", "rank", "_all", "_cum_all")
        u = running_total(u, "product_id", "rank", "_acc", "_cum_acc")
        u = u.select(
            "rank",
            "accepted",
            (F.col("stock").isNull() | (F.col("stock") - (F.col("_cum_all") - F.col("qty")) >= F.col("qty"))).alias("_sure_ok"),
            (F.col("stock").isNotNull() & (F.col("stock") - (F.col("_cum_acc") - F.col("_acc")) < F.col("qty"))).alias("_sure_bad"),
        )
        stock_view = u.groupBy("rank").agg(
            F.min(F.col("_sure_ok").cast("int")).alias("_stock_ok"), F.max(F.col("_sure_bad").cast("int")).alias("_stock_bad")
        )
        i = ids.join(open_ranks, "rank", "inner")
        holders = i.groupBy("order_item_id").agg(
            F.min("rank").alias("_first_any"), F.min(F.when(F.col("accepted"), F.col("rank"))).alias("_first_acc")
        )
        id_view = (
            i.join(holders, "order_item_id")
            .groupBy("rank")
            .agg(
                F.max((F.col("_first_any") < F.col("rank")).cast("int")).alias("_id_maybe"),
                F.max((F.col("_first_acc") < F.col("rank")).cast("int")).alias("_id_bad"),
            )
        )
        judged = (
            status.join(stock_view, "rank", "left")
            .join(id_view, "rank", "left")
            .select(
                "rank",
                F.when(F.col("accepted").isNotNull(), F.col("accepted"))
                .when((F.coalesce("_stock_bad", F.lit(0)) == 1) | (F.coalesce("_id_bad", F.lit(0)) == 1), F.lit(False))
                .when((F.coalesce("_stock_ok", F.lit(1)) == 1) & (F.coalesce("_id_maybe", F.lit(0)) == 0), F.lit(True))
                .alias("accepted"),
                F.when(
                    F.col("accepted").isNull() & (F.coalesce("_stock_bad", F.lit(0)) == 1),
                    F.array_union(F.col("reasons"), F.array(F.lit("insufficient_stock"))),
                )
                .otherwise(F.col("reasons"))
                .alias("reasons"),
                "_id_bad",
            )
            .select(
                "rank",
                "accepted",
                F.when(
                    F.col("accepted").isNotNull() & ~F.col("accepted") & (F.coalesce("_id_bad", F.lit(0)) == 1),
                    F.array_union(F.col("reasons"), F.array(F.lit("order_item_id_in_earlier_workbook"))),
                )
                .otherwise(F.col("reasons"))
                .alias("reasons"),
            )
            .checkpoint()
        )
        status = judged
    return base.select("path", "rank", "line_count").join(status, "rank").select(
        "path", "rank", "line_count", "accepted", "reasons"
    )


def accepted_lines(decoded: DataFrame, decisions: DataFrame) -> DataFrame:
    """Order lines of accepted workbooks, as order_lines rows."""
    ok = decisions.filter("accepted").select("path")
    return decoded.join(ok, "path", "left_semi").select(
        "order_item_id", "order_id", "product_id", "quantity", "price"
    )


def stock_after_lines(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    used = new_lines.groupBy("product_id").agg(F.sum("quantity").alias("_used"))
    cols = products.columns
    return (
        products.join(used, "product_id", "left")
        .withColumn("stock", (F.col("stock") - F.coalesce(F.col("_used"), F.lit(0))).cast("int"))
        .select(*cols)
    )
