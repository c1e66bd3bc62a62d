"""What shops ask about the past: when products could be bought, and what discounts replaced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.text import trim_ws
from changeflow.operators.changelog import with_eff_ts_distinct
from changeflow.plans.products import ProductLogs, price_history, ts_lit


def _buyable_changes(logs: ProductLogs) -> DataFrame:
    """Per product and instant, how many complete and how many buyable variants come or go.

    Each variant's details, prices and stock lie on one line; after every record its state is known.
    The state before is taken back from the product it belonged to, so moved variants count rightly.
    """
    in_stock = (F.col("value.availabilityStatus") == "IN_STOCK") & (F.col("value.stockLevel") > 0)

    def line(log: DataFrame, name: str, value: Column) -> DataFrame:
        # A tombstone is a struct that holds null: it replaces the value before it.
        return with_eff_ts_distinct(log).select("key", "eff_ts", "partition", "offset", F.struct(value.alias("v")).alias(name))

    feeds = [
        line(logs.details, "owner", F.col("value.productSku")),
        line(logs.prices, "priced", F.when(F.col("value").isNotNull(), True)),
        line(logs.stock, "stocked", F.when(F.col("value").isNotNull(), F.coalesce(in_stock, F.lit(False)))),
    ]
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)
    # Offsets order the records of one feed; between feeds, records of one instant take effect together.
    w = Window.partitionBy("key").orderBy("eff_ts", "partition", "offset")
    state = {c: F.last(c, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))["v"]
             for c in ("owner", "priced", "stocked")}
    states = records.select("key", "eff_ts", "partition", "offset", *[c.alias(n) for n, c in state.items()]).select(
        "key", "eff_ts", "partition", "offset",
        F.when(F.col("priced") & F.col("stocked").isNotNull() & F.col("owner").isNotNull(),
               F.struct(F.col("owner").alias("productSku"), F.col("stocked").cast("int").alias("buyable"))).alias("now"))
    steps = states.withColumn("was", F.lag("now").over(w)).where(~F.col("now").eqNullSafe(F.col("was")))
    return steps.select("eff_ts", F.explode(F.array(
        F.struct("now.productSku", F.lit(1).alias("complete"), F.col("now.buyable").alias("buyable")),
        F.struct("was.productSku", F.lit(-1).alias("complete"), (-F.col("was.buyable")).alias("buyable")),
    )).alias("s")).where(F.col("s.productSku").isNotNull()).select("s.*", "eff_ts", F.lit(0).alias("described"))


def product_availability(
    logs: ProductLogs, t1: str = "2024-01-01T00:00:00Z", t2: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """How long each product was listed and could be bought from ``t1`` to ``t2``, with its stock-outs.

    A product is listed while it has a description and a complete variant. Running sums of what comes
    and goes give its state between any two changes.
    """
    w = Window.partitionBy("key").orderBy("partition", "offset")
    live = F.col("value").isNotNull().cast("int")
    described = with_eff_ts_distinct(logs.descriptions).select(
        F.col("key").alias("productSku"), "eff_ts", (live - F.coalesce(F.lag(live).over(w), F.lit(0))).alias("described"),
        F.lit(0).alias("complete"), F.lit(0).alias("buyable"))
    # What happened before the period counts at its start.
    steps = described.unionByName(_buyable_changes(logs)).where(F.col("eff_ts") < ts_lit(t2)).groupBy(
        "productSku", F.greatest("eff_ts", ts_lit(t1)).alias("start")
    ).agg(*[F.sum(c).alias(c) for c in ("described", "complete", "buyable")])
    order = Window.partitionBy("productSku").orderBy("start")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.sum(c).over(upto) for c in ("described", "complete", "buyable")}
    listed = (total["described"] > 0) & (total["complete"] > 0)
    end = F.coalesce(F.lead("start").over(order), ts_lit(t2))
    spans = steps.select(
        "productSku", "start", (F.unix_millis(end) - F.unix_millis("start")).alias("ms"),
        listed.alias("listed"), (listed & (total["buyable"] > 0)).alias("buyable"))
    out = F.col("listed") & ~F.col("buyable")
    # The spans of one stock-out follow each other: the count of other spans before them is the same.
    stretches = spans.withColumn("stretch", F.sum(F.when(out, 0).otherwise(1)).over(upto)).groupBy("productSku", "stretch").agg(
        F.sum(F.when(F.col("listed"), F.col("ms")).otherwise(0)).alias("listed_ms"),
        F.sum(F.when(F.col("buyable"), F.col("ms")).otherwise(0)).alias("buyable_ms"),
        F.sum(F.when(out, F.col("ms")).otherwise(0)).alias("out_ms"))
    return stretches.groupBy("productSku").agg(
        F.sum("listed_ms").alias("listed_ms"), F.sum("buyable_ms").alias("buyable_ms"),
        F.count(F.when(F.col("out_ms") > 0, 1)).alias("n_stockouts"), F.max("out_ms").alias("longest_stockout_ms"),
    ).where("listed_ms > 0")


def discount_prior_prices(logs: ProductLogs, as_of: str = "2024-07-01T00:00:00Z", days: int = 30) -> DataFrame:
    """For each discount running at ``as_of``, the lowest price charged in the ``days`` before it began.

    Each price version is cut where its discount starts and ends, which gives the price charged in every
    piece of time. Discounts that follow each other without a gap count as one.
    """
    far = ts_lit("9999-12-31T00:00:00Z")
    versions = price_history(logs).where(~F.col("deleted")).select(
        "variantSku", "offset", "currency", "price", F.col("discount.discountPrice").alias("discountPrice"),
        F.col("valid_from").alias("a"), F.coalesce("valid_to", far).alias("d"),
        F.col("discount.validFrom").alias("validFrom"), F.col("discount.validTo").alias("validTo"))
    begins = F.greatest("a", F.least("d", F.coalesce("validFrom", "a")))
    ends = F.greatest(begins, F.least("d", F.coalesce("validTo", "d")))
    begins, ends = (F.when(F.col("discountPrice").isNotNull(), c).otherwise(F.col("d")) for c in (begins, ends))

    def piece(start: Column, end: Column, charged: str, running: bool) -> Column:
        return F.struct(start.alias("start"), end.alias("end"), F.col(charged).alias("charged"), F.lit(running).alias("running"))

    pieces = versions.withColumn("b", begins).withColumn("c", ends).select(
        "variantSku", "currency", "price", "discountPrice",
        F.inline(F.array(piece(F.col("a"), F.col("b"), "price", False), piece(F.col("b"), F.col("c"), "discountPrice", True),
                         piece(F.col("c"), F.col("d"), "price", False))),
    ).where(F.col("start") < F.col("end"))
    order = Window.partitionBy("variantSku").orderBy("start")
    follows = F.col("running") & F.lag("running").over(order) & (F.lag("end").over(order) == F.col("start"))
    since = F.last(F.when(F.col("first"), F.col("start")), ignorenulls=True).over(order)
    t = ts_lit(as_of)
    current = F.when(F.col("running") & (F.col("start") <= t) & (F.col("end") > t),
                     F.struct("currency", "price", "discountPrice", F.col("since").alias("discount_since")))
    whole = Window.partitionBy("variantSku")
    seen = pieces.withColumn("first", ~F.coalesce(follows, F.lit(False))).withColumn("since", since).withColumn(
        "now", F.max(current).over(whole)).where(F.col("now").isNotNull())
    start = F.col("now.discount_since")
    before = (F.col("start") < start) & (F.col("end") > start - F.make_interval(days=F.lit(days))) & (
        F.upper(trim_ws(F.col("currency"))) == F.upper(trim_ws(F.col("now.currency"))))
    return seen.groupBy("variantSku").agg(
        F.first("now").alias("now"), F.min(F.when(before, F.col("charged"))).alias("prior_price"),
    ).select("variantSku", "now.*", "prior_price", (F.col("now.discountPrice") < F.col("prior_price")).alias("is_reduction"))
