"""The product job: five change feeds folded into one nested, current document per product.

Descriptions, variant details, prices and stock are tables (latest value per key, tombstones
delete). Attributes are an append-only event stream grouped by product. A variant is complete
when its detail, price and stock all exist; a product document needs a current description and
at least one complete variant.

Every aggregate groups by the join key of the next step, so the joins reuse the aggregates'
partitioning instead of shuffling again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.json import product_document_json
from changeflow.functions.text import casefold_strip
from changeflow.operators.changelog import (
    latest_per_key, with_eff_ts, with_eff_ts_distinct, with_eff_ts_split,
)
from changeflow.operators.quarantine import quarantine, valid_records
from changeflow.schemas import FEED_VALUES, PRODUCT_FEEDS
from changeflow.session import new_work_dir
from changeflow.sources.logs import Feeds, distinct_records

DEFAULT_AS_OF = "2025-01-01T00:00:00Z"
#: Description records for each bucket of a stored product table.
BUCKET_RECORDS = 50_000

DESCRIPTION_FIELDS = (
    "name", "description", "category", "brand", "createdAt", "updatedAt",
)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal; strings are ISO-8601 instants (``Z`` or an offset), read as UTC."""
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    return F.to_timestamp(F.lit(value))


@dataclass(frozen=True)
class ProductLogs:
    """The valid records of the five product feeds (replays not yet removed)."""

    descriptions: DataFrame
    attributes: DataFrame
    details: DataFrame
    prices: DataFrame
    stock: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "ProductLogs":
        feeds = Feeds(spark, base_dir)
        return cls.from_logs({f: feeds.log(f) for f in PRODUCT_FEEDS})

    @classmethod
    def from_logs(cls, logs: dict[str, DataFrame]) -> "ProductLogs":
        v = {f: valid_records(logs[f], f) for f in PRODUCT_FEEDS}
        return cls(
            v["product_descriptions"], v["product_attributes"], v["variant_details"],
            v["variant_prices"], v["variant_stock"],
        )

    def with_eff_ts(self) -> "ProductLogs":
        """Add ``eff_ts`` (running max of ts per record key in offset order) to every feed."""
        return ProductLogs(
            with_eff_ts(self.descriptions), with_eff_ts_split(self.attributes).drop("copy"),
            with_eff_ts(self.details), with_eff_ts(self.prices), with_eff_ts(self.stock),
        )

    def up_to(self, t: str | dt.datetime) -> "ProductLogs":
        """Only records with ``eff_ts <= t``; requires :meth:`with_eff_ts` first."""
        bound = ts_lit(t)
        return ProductLogs(*(df.where(F.col("eff_ts") <= bound) for df in self._frames()))

    def after(self, lo: str | dt.datetime, hi: str | dt.datetime | None) -> "ProductLogs":
        """Only records with ``lo < eff_ts <= hi`` (no upper bound when ``hi`` is None)."""
        cond = F.col("eff_ts") > ts_lit(lo)
        if hi is not None:
            cond = cond & (F.col("eff_ts") <= ts_lit(hi))
        return ProductLogs(*(df.where(cond) for df in self._frames()))

    def of_products(self, products: DataFrame) -> "ProductLogs":
        """Only the records that can shape the documents of ``products`` (distinct ``productSku``).

        A document reads its product's description, its attributes and the variants whose current
        detail names it. Each such variant has a detail record that names the product, so the
        variant feeds are cut to the variants that ever named one of the products.
        """
        named = F.col("value.productSku") == products["productSku"]
        variants = (
            self.details.where(F.col("value").isNotNull()).join(products, named, "left_semi")
            .select(F.col("key").alias("variantSku")).distinct()
        )

        def by_variant(df: DataFrame) -> DataFrame:
            return df.join(variants, df["key"] == variants["variantSku"], "left_semi")

        described = self.descriptions["key"] == products["productSku"]
        return ProductLogs(
            self.descriptions.join(products, described, "left_semi"),
            self.attributes.join(products, named, "left_semi"),
            by_variant(self.details), by_variant(self.prices), by_variant(self.stock),
        )

    def stored(self, path: str) -> "ProductLogs":
        """The same records written under ``path`` and read back, so later reads start there."""
        frames = []
        for feed, df in zip(PRODUCT_FEEDS, self._frames()):
            df.write.option("compression", "zstd").parquet(f"{path}/{feed}")
            frames.append(df.sparkSession.read.schema(df.schema).parquet(f"{path}/{feed}"))
        return ProductLogs(*frames)

    def _frames(self) -> tuple[DataFrame, ...]:
        return (self.descriptions, self.attributes, self.details, self.prices, self.stock)


# ---- tables (latest value per key) ----------------------------------------------------------


def _current(log: DataFrame, key_name: str, fields: tuple[str, ...]) -> DataFrame:
    latest = latest_per_key(log.select("key", "value", "ts", "offset"), ["key"])
    return latest.select(
        F.col("key").alias(key_name),
        *[F.col(f"value.{f}").alias(f) for f in fields],
        "ts", "offset",
    )


def current_descriptions(logs: ProductLogs) -> DataFrame:
    """Latest description per productSku (the record key), tombstones applied."""
    return _current(logs.descriptions, "productSku", DESCRIPTION_FIELDS)


def current_variant_details(logs: ProductLogs) -> DataFrame:
    """Latest detail per variantSku: owning product and variant map."""
    return _current(logs.details, "variantSku", ("productSku", "variant"))


def current_prices(logs: ProductLogs) -> DataFrame:
    """Latest price and discount per variantSku."""
    return _current(logs.prices, "variantSku", ("currency", "price", "discount"))


def current_stock(logs: ProductLogs) -> DataFrame:
    """Latest stock level and availability per variantSku."""
    return _current(
        logs.stock, "variantSku", ("stockLevel", "availabilityStatus", "lastUpdated")
    )


def prices_as_of(logs: ProductLogs, as_of: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """The price table as it stood at ``as_of`` (records with ``eff_ts <= as_of``)."""
    timed = with_eff_ts(logs.prices)
    return current_prices(replace(logs, prices=timed.where(F.col("eff_ts") <= ts_lit(as_of))))


# ---- attributes -----------------------------------------------------------------------------


def _attribute_events(logs: ProductLogs) -> DataFrame:
    return logs.attributes.where(F.col("value").isNotNull())


def product_attribute_map(logs: ProductLogs) -> DataFrame:
    """One row per (productSku, attributeId): its last event (highest offset) and event count.

    Replays are removed first; the per-pair aggregate has a map-side partial step, so a product
    or attribute holding a large share of all events does not land whole in one task.
    """
    events = distinct_records(_attribute_events(logs).select("partition", "offset", "value"))
    return (
        events.groupBy(
            F.col("value.productSku").alias("productSku"),
            F.col("value.attributeId").alias("attributeId"),
        )
        .agg(
            F.max_by(F.struct("value.attributeName", "value.attributeValue"), "offset")
            .alias("_last"),
            F.count(F.lit(1)).alias("n_events"),
        )
        .select(
            "productSku", "attributeId",
            F.col("_last.attributeName").alias("attributeName"),
            F.col("_last.attributeValue").alias("attributeValue"),
            "n_events",
        )
    )


def last_attribute_events(logs: ProductLogs) -> DataFrame:
    """The last event (highest offset) per (productSku, attributeId), for the documents.

    Export replays repeat an event verbatim, so they cannot change which event is last; unlike
    :func:`product_attribute_map`, which counts events, this needs no replay-removal shuffle of
    the largest feed, only the per-pair aggregate with its map-side partial step.
    """
    events = _attribute_events(logs)
    return events.groupBy(
        F.col("value.productSku").alias("productSku"),
        F.col("value.attributeId").alias("attributeId"),
    ).agg(
        F.max_by(F.struct("value.attributeName", "value.attributeValue"), "offset").alias("_last")
    ).select(
        "productSku", "attributeId",
        F.col("_last.attributeName").alias("attributeName"),
        F.col("_last.attributeValue").alias("attributeValue"),
    )


def attribute_maps(attribute_map: DataFrame) -> DataFrame:
    """Gather each product's pairs into ``attributes``: attributeId -> last event, sorted."""
    event = F.struct("attributeId", "productSku", "attributeName", "attributeValue")
    return attribute_map.groupBy("productSku").agg(
        F.map_from_entries(
            F.array_sort(F.collect_list(F.struct(F.col("attributeId"), event)))
        ).alias("attributes")
    )


def attribute_history(logs: ProductLogs) -> DataFrame:
    """Every attribute event of each product, in event order (eff_ts, partition, offset)."""
    events = with_eff_ts_split(logs.attributes).where(~F.col("copy") & F.col("value").isNotNull())
    packed = F.struct(
        F.col("eff_ts"), F.col("partition"), F.col("offset"), F.col("value").alias("event")
    )
    return (
        events.groupBy(F.col("value.productSku").alias("productSku"))
        .agg(F.sort_array(F.collect_list(packed)).alias("_events"))
        .select(
            "productSku",
            F.transform("_events", lambda e: e["event"]).alias("events"),
            F.size("_events").cast("bigint").alias("n_events"),
        )
    )


def attribute_spelling_variants(logs: ProductLogs) -> DataFrame:
    """Attribute values written several ways ('red', ' red', 'RED') under one normal form."""
    pairs = product_attribute_map(logs).select(
        "productSku", "attributeName", "attributeValue",
        casefold_strip(F.col("attributeName")).alias("norm_name"),
        casefold_strip(F.col("attributeValue")).alias("norm_value"),
    )
    return (
        pairs.groupBy("norm_name", "norm_value")
        .agg(
            F.sort_array(F.collect_set("attributeValue")).alias("spellings"),
            F.countDistinct("productSku").alias("n_products"),
        )
        .where(F.size("spellings") >= 2)
    )


# ---- variants -------------------------------------------------------------------------------


def variant_price_stock(logs: ProductLogs) -> DataFrame:
    """Current price joined with current stock; listed only when both exist."""
    price = current_prices(logs).drop("ts", "offset")
    stock = current_stock(logs).drop("ts", "offset")
    return price.join(stock, "variantSku", "inner")


def complete_variants(logs: ProductLogs) -> DataFrame:
    """Detail, price and stock joined per variantSku into the nine-field variant record."""
    detail = current_variant_details(logs).drop("ts", "offset")
    return detail.join(variant_price_stock(logs), "variantSku", "inner").select(
        "variantSku", "productSku", "variant", "currency", "price", "discount",
        "stockLevel", "availabilityStatus", "lastUpdated",
    )


def _by_variant_sku(left: Column, right: Column) -> Column:
    return (
        F.when(left["variantSku"] < right["variantSku"], -1)
        .when(left["variantSku"] > right["variantSku"], 1)
        .otherwise(0)
    )


def variant_lists(variants: DataFrame) -> DataFrame:
    """Group complete variants by productSku into the sorted lists of the product document.

    ``_records`` keeps the full variant records (with maps) for the JSON document.
    """
    record = F.struct(
        "variantSku", "productSku", "variant", "currency", "price", "discount",
        "stockLevel", "availabilityStatus", "lastUpdated",
    )
    grouped = variants.groupBy("productSku").agg(
        F.array_sort(F.collect_list(record), _by_variant_sku).alias("_records")
    )
    return grouped.select(
        "productSku",
        F.transform(
            "_records",
            lambda v: F.struct(
                v["variantSku"].alias("variantSku"), v["currency"].alias("currency"),
                v["price"].alias("price"), v["stockLevel"].alias("stockLevel"),
                v["availabilityStatus"].alias("availabilityStatus"),
                v["lastUpdated"].alias("lastUpdated"),
            ),
        ).alias("variants"),
        F.transform(
            "_records",
            lambda v: F.struct(
                v["variantSku"].alias("variantSku"),
                v["discount"]["discountPrice"].alias("discountPrice"),
                v["discount"]["validFrom"].alias("validFrom"),
                v["discount"]["validTo"].alias("validTo"),
            ),
        ).alias("discounts"),
        F.flatten(
            F.transform(
                "_records",
                lambda v: F.transform(
                    F.array_sort(F.map_entries(v["variant"])),
                    lambda e: F.struct(
                        v["variantSku"].alias("variantSku"), e["key"].alias("key"),
                        e["value"].alias("value"),
                    ),
                ),
            )
        ).alias("variant_options"),
        "_records",
    )


def product_variant_lists(logs: ProductLogs) -> DataFrame:
    """Each product's current complete variants as one list sorted by variantSku."""
    return variant_lists(complete_variants(logs)).select(
        "productSku", "variants", "discounts", "variant_options",
        F.size("variants").alias("n_variants"),
    )


# ---- product documents ----------------------------------------------------------------------

ATTRIBUTES_TYPE = (
    "map<string,struct<attributeId:string,productSku:string,attributeName:string,"
    "attributeValue:string>>"
)


def products_with_attributes(logs: ProductLogs) -> DataFrame:
    """Current descriptions left-joined with attribute maps; no attributes gives ``{}``."""
    desc = current_descriptions(logs).drop("ts", "offset")
    attrs = attribute_maps(last_attribute_events(logs))
    return desc.join(attrs, "productSku", "left").select(
        "productSku", *DESCRIPTION_FIELDS,
        F.coalesce("attributes", F.create_map().cast(ATTRIBUTES_TYPE)).alias("attributes"),
    )


PRODUCT_COLUMNS = (
    "productSku", *DESCRIPTION_FIELDS, "attributes", "variants", "discounts", "variant_options",
    "computedAt",
)


def product_documents(logs: ProductLogs, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Product documents with the internal ``_records`` column (full variant records)."""
    lists = variant_lists(complete_variants(logs))
    return (
        products_with_attributes(logs)
        .join(lists, "productSku", "inner")
        .withColumn("computedAt", ts_lit(as_of))
        .select(*PRODUCT_COLUMNS, "_records")
    )


def product_full_context(
    logs: ProductLogs, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The current nested document of every product with a description and a complete variant."""
    return product_documents(logs, as_of).drop("_records")


def product_json_documents(
    logs: ProductLogs, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every current product document rendered as one JSON text."""
    docs = product_documents(logs, as_of)
    return docs.select("productSku", product_document_json().alias("json"))


def product_price_range(logs: ProductLogs) -> DataFrame:
    """Per product and currency: least and greatest current price, variants, variants in stock."""
    v = product_full_context(logs).select(
        "productSku", F.explode("variants").alias("v")
    )
    return v.groupBy("productSku", F.col("v.currency").alias("currency")).agg(
        F.min("v.price").alias("min_price"),
        F.max("v.price").alias("max_price"),
        F.count(F.lit(1)).alias("n_variants"),
        F.count(
            F.when((F.col("v.availabilityStatus") == "IN_STOCK") & (F.col("v.stockLevel") > 0), 1)
        ).alias("n_in_stock"),
    )


def price_quantiles_approx(logs: ProductLogs, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of current variant prices per currency and category.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial sketches, so a
    large group is summarised map-side; rank error is at most ``n / accuracy``.
    """
    v = product_full_context(logs).select("category", F.explode("variants").alias("v"))
    q = F.percentile_approx("v.price", [0.5, 0.9], accuracy)
    return (
        v.groupBy(F.col("v.currency").alias("currency"), "category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("currency", "category", "n", F.col("_q")[0].alias("p50"),
                F.col("_q")[1].alias("p90"))
    )


def orphan_product_records(logs: ProductLogs) -> DataFrame:
    """Current records the product job ignores because their product or partner part is missing.

    One pass: the current detail, price and stock tables are full-outer-joined on variantSku
    (all three come out of aggregates on that key, so the joins need no further shuffle), which
    classifies every variant as complete, detail only or price-stock only. The distinct
    attribute pairs join those rows, and one left join to the current descriptions finds the
    attributes and complete variants whose product has none.
    """
    desc = current_descriptions(logs).select(F.col("productSku").alias("_described"))
    detail = current_variant_details(logs).select("variantSku", "productSku")
    price = current_prices(logs).select("variantSku", F.lit(True).alias("_price"))
    stock = current_stock(logs).select("variantSku", F.lit(True).alias("_stock"))
    variants = detail.join(price, "variantSku", "full_outer").join(stock, "variantSku", "full_outer")
    has_detail = F.col("productSku").isNotNull()
    has_ps = F.col("_price").isNotNull() & F.col("_stock").isNotNull()
    kind = (
        F.when(has_detail & has_ps, F.lit("variant"))
        .when(has_detail, F.lit("detail_only"))
        .when(has_ps, F.lit("price_stock_only"))
    )
    variant_rows = variants.select(
        kind.alias("kind"), F.col("variantSku").alias("id"), "productSku"
    ).where(F.col("kind").isNotNull())
    attribute_rows = _attribute_events(logs).select(
        F.lit("attribute").alias("kind"), F.col("value.attributeId").alias("id"),
        F.col("value.productSku").alias("productSku"),
    ).distinct()
    rows = attribute_rows.unionByName(variant_rows)
    needs_product = F.col("kind").isin("attribute", "variant")
    return rows.join(desc, rows["productSku"] == desc["_described"], "left").where(
        ~needs_product | F.col("_described").isNull()
    ).select("kind", "id", "productSku")


# ---- history and change -------------------------------------------------------------------


def _history(log: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    records = with_eff_ts_distinct(log)
    w = Window.partitionBy("key").orderBy("partition", "offset")
    return records.select(
        F.col("key").alias("variantSku"), "offset",
        F.col("eff_ts").alias("valid_from"),
        F.lead("eff_ts").over(w).alias("valid_to"),
        F.col("value").isNull().alias("deleted"),
        *[F.col(f"value.{f}").alias(f) for f in fields],
    )


def price_history(logs: ProductLogs) -> DataFrame:
    """Validity intervals of every variant price, deletions included."""
    return _history(logs.prices, ("currency", "price", "discount"))


def stock_history(logs: ProductLogs) -> DataFrame:
    """Validity intervals of every variant's stock level and availability, deletions included."""
    return _history(logs.stock, ("stockLevel", "availabilityStatus", "lastUpdated"))


def _comparable(doc: DataFrame) -> Column:
    """A comparable form of a document without computedAt (maps become sorted entry lists)."""
    return F.struct(
        *DESCRIPTION_FIELDS,
        F.array_sort(F.map_entries("attributes")).alias("attributes"),
        "variants", "discounts", "variant_options",
    )


def comparable_document(doc: Column) -> Column:
    """:func:`_comparable` for a document held in one struct column; null stays null."""
    return F.when(doc.isNotNull(), F.struct(
        *[doc[f] for f in DESCRIPTION_FIELDS],
        F.array_sort(F.map_entries(doc["attributes"])).alias("attributes"),
        doc["variants"], doc["discounts"], doc["variant_options"],
    ))


def _in_snapshots(logs: ProductLogs, cuts: dict[str, str]) -> ProductLogs:
    """The timed feeds once per snapshot a record is visible in, keys namespaced by snapshot.

    ``cuts`` maps a one-character tag to its instant. A record with ``eff_ts`` at or before a
    cut is copied under that tag (an ``explode`` in the same stage, so each feed is still read
    and windowed once), and every key the document plan groups or joins on becomes
    ``<tag>|<key>``; the plan then builds the documents of all snapshots at once.
    """

    def tagged(df: DataFrame) -> DataFrame:
        tags = F.array_compact(F.array(*[
            F.when(F.col("eff_ts") <= ts_lit(t), F.lit(tag)) for tag, t in cuts.items()
        ]))
        return df.withColumn("_snap", F.explode(tags))

    def ns(c: Column) -> Column:
        return F.concat(F.col("_snap"), F.lit("|"), c)

    def keyed(df: DataFrame) -> DataFrame:
        return tagged(df).withColumn("key", ns(F.col("key")))

    def owned(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "value", F.col("value").withField("productSku", ns(F.col("value.productSku")))
        )

    return ProductLogs(
        keyed(logs.descriptions),
        owned(tagged(logs.attributes)),
        owned(keyed(logs.details)),
        keyed(logs.prices),
        keyed(logs.stock),
    )


def _strip_tag(c: Column) -> Column:
    return c.substr(3, 1 << 30)


def product_changelog(
    logs: ProductLogs,
    t1: str = "2024-07-01T00:00:00Z",
    t2: str = "2025-01-01T00:00:00Z",
) -> DataFrame:
    """Product changes between two snapshots, as upserts and deletes, ignoring computedAt.

    Both snapshots' documents come out of one document plan over the feeds tagged by snapshot
    (see :func:`_in_snapshots`); one aggregate by productSku then pairs each product's old and
    new document, so every feed is scanned and shuffled once for both.
    """
    docs = product_full_context(_in_snapshots(logs.with_eff_ts(), {"1": t1, "2": t2}), t2)
    clean = docs.select(
        docs["productSku"].substr(1, 1).alias("_snap"),
        _strip_tag(F.col("productSku")).alias("productSku"),
        *DESCRIPTION_FIELDS,
        F.transform_values(
            "attributes", lambda _, v: v.withField("productSku", _strip_tag(v["productSku"]))
        ).alias("attributes"),
        *[
            F.transform(c, lambda e: e.withField("variantSku", _strip_tag(e["variantSku"])))
            .alias(c)
            for c in ("variants", "discounts", "variant_options")
        ],
        "computedAt",
    )
    cols = [c for c in PRODUCT_COLUMNS if c != "productSku"]
    doc = F.struct(*[F.col(c) for c in cols])
    paired = clean.groupBy("productSku").agg(
        F.first(F.when(F.col("_snap") == "1", doc), ignorenulls=True).alias("_old"),
        F.first(F.when(F.col("_snap") == "2", doc), ignorenulls=True).alias("_new"),
    )

    changed = paired.where(
        ~comparable_document(F.col("_old")).eqNullSafe(comparable_document(F.col("_new")))
    )
    op = F.when(F.col("_new").isNotNull(), F.lit("upsert")).otherwise(F.lit("delete"))
    return changed.select("productSku", op.alias("op"), *[F.col(f"_new.{c}").alias(c) for c in cols])


def variant_owners(logs: ProductLogs) -> DataFrame:
    """(variantSku, productSku): the product that each current variant belongs to."""
    owner = F.when(F.col("value").isNotNull(), F.struct("value.productSku"))
    return _current(logs.details.withColumn("value", owner), "variantSku", ("productSku",))


def touched_products(delta: ProductLogs, details_before: DataFrame) -> DataFrame:
    """Products an increment can change: described, attributed, or owning a touched variant."""
    touched_variants = reduce(
        DataFrame.unionByName,
        [
            delta.details.select(F.col("key").alias("variantSku")),
            delta.prices.select(F.col("key").alias("variantSku")),
            delta.stock.select(F.col("key").alias("variantSku")),
        ],
    ).distinct()
    owners_before = details_before.join(touched_variants, "variantSku", "left_semi").select(
        "productSku"
    )
    owners_after = delta.details.where(F.col("value").isNotNull()).select(
        F.col("value.productSku").alias("productSku")
    )
    return reduce(
        DataFrame.unionByName,
        [
            delta.descriptions.select(F.col("key").alias("productSku")),
            delta.attributes.where(F.col("value").isNotNull()).select(
                F.col("value.productSku").alias("productSku")
            ),
            owners_before,
            owners_after,
        ],
    ).where(F.col("productSku").isNotNull()).distinct()


def current_table(changes: DataFrame) -> DataFrame:
    """The product table that ``changes`` add up to: the last version of each product, if it has one."""
    columns = [c for c in PRODUCT_COLUMNS if c != "productSku"]
    latest = changes.groupBy("productSku").agg(F.max_by(F.struct(*columns), "version").alias("doc"))
    return latest.where(F.col("doc.computedAt").isNotNull()).select("productSku", "doc.*")


def product_table_merge(
    spark: SparkSession,
    logs: ProductLogs,
    cut: str = "2024-01-01T00:00:00Z",
    increments: tuple[str | None, ...] = ("2024-07-01T00:00:00Z", None),
    computed_at: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the product table from records up to ``cut``, then merge later increments.

    ``increments`` are the instants up to which records arrive each time; None is the end. An
    increment rebuilds the products it touches from their own records, and writes only these: their new
    documents, or a row of nulls for a product that no longer has one. Reading the table keeps
    each product's last version, so applying an increment again changes nothing.

    The table lies in a new folder under the session's checkpoint folder. So do the feeds with
    their effective times, which are worked out once. All versions are bucketed by ``productSku``,
    so reading the table doesn't shuffle the documents.
    """
    work = new_work_dir(spark, "product_table")
    timed = logs.with_eff_ts().stored(f"{work}/log")
    name = work.rsplit("/", 1)[1].replace("-", "_")
    # The documents come in hashed partitions. Buckets that divide their number keep the files few.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = min(partitions, 8 + timed.descriptions.count() // BUCKET_RECORDS)
    buckets = next(n for n in range(most, 0, -1) if partitions % n == 0)

    def add(docs: DataFrame, version: int) -> None:
        (docs.withColumn("version", F.lit(version)).write.mode("append").bucketBy(buckets, "productSku")
         .option("path", f"{work}/table").option("compression", "zstd").saveAsTable(name))

    add(product_full_context(timed.up_to(cut), computed_at), 0)
    lo = cut
    for i, hi in enumerate(increments, start=1):
        touched_products(timed.after(lo, hi), variant_owners(timed.up_to(lo))).write.parquet(f"{work}/touched/{i}")
        touched = spark.read.schema("productSku string").parquet(f"{work}/touched/{i}")
        until = timed if hi is None else timed.up_to(hi)
        fresh = product_full_context(until.of_products(touched), computed_at)
        add(touched.join(fresh, "productSku", "left"), i)
        if hi is None:
            break
        lo = hi
    return current_table(spark.table(name)).select(*PRODUCT_COLUMNS)


def variant_moves(logs: ProductLogs) -> DataFrame:
    """Re-key the variant change history by product as retractions (-1) and additions (+1).

    The three variant feeds are merged per variantSku in (eff_ts, feed, partition, offset)
    order; each part's latest value is carried forward, and every record that changes the
    complete variant emits the old one with sign -1 and the new one with sign +1.
    """
    parts = {"variant_details": "d", "variant_prices": "p", "variant_stock": "s"}

    def tagged(df: DataFrame, feed: str) -> DataFrame:
        records = with_eff_ts_distinct(df)
        slots = []
        for name, alias in parts.items():
            slot_type = f"struct<v:{FEED_VALUES[name].simpleString()}>"
            if name == feed:
                slots.append(F.struct(F.col("value").alias("v")).cast(slot_type).alias(alias))
            else:
                slots.append(F.lit(None).cast(slot_type).alias(alias))
        return records.select(
            F.col("key").alias("variantSku"), F.lit(feed).alias("feed"), "eff_ts",
            "partition", "offset", *slots,
        )

    merged = reduce(
        DataFrame.unionByName,
        [tagged(logs.details, "variant_details"), tagged(logs.prices, "variant_prices"),
         tagged(logs.stock, "variant_stock")],
    )
    w = Window.partitionBy("variantSku").orderBy("eff_ts", "feed", "partition", "offset")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = merged.select(
        "variantSku", "feed", "partition", "offset", "eff_ts",
        F.last("d", ignorenulls=True).over(upto)["v"].alias("d"),
        F.last("p", ignorenulls=True).over(upto)["v"].alias("p"),
        F.last("s", ignorenulls=True).over(upto)["v"].alias("s"),
    )
    complete = F.when(
        F.col("d").isNotNull() & F.col("p").isNotNull() & F.col("s").isNotNull(),
        F.struct(
            F.col("d.productSku").alias("productSku"), F.col("d.variant").alias("variant"),
            F.col("p.currency").alias("currency"), F.col("p.price").alias("price"),
            F.col("p.discount").alias("discount"), F.col("s.stockLevel").alias("stockLevel"),
            F.col("s.availabilityStatus").alias("availabilityStatus"),
            F.col("s.lastUpdated").alias("lastUpdated"),
        ),
    )
    with_cv = state.select("variantSku", "feed", "partition", "offset", "eff_ts",
                           complete.alias("cv"))
    comparable = F.when(
        F.col("cv").isNotNull(),
        F.struct(
            F.col("cv.productSku"), F.array_sort(F.map_entries("cv.variant")),
            F.col("cv.currency"), F.col("cv.price"), F.col("cv.discount"),
            F.col("cv.stockLevel"), F.col("cv.availabilityStatus"), F.col("cv.lastUpdated"),
        ),
    )
    steps = with_cv.select(
        "*",
        comparable.alias("_cmp"),
        F.lag("cv").over(w).alias("prev"),
        F.lag(comparable).over(w).alias("_prev_cmp"),
    ).where(~F.col("_cmp").eqNullSafe(F.col("_prev_cmp")))
    out_cols = ["variantSku", "productSku", "sign", "feed", "partition", "offset", "variant",
                "currency", "price", "discount", "stockLevel", "availabilityStatus",
                "lastUpdated"]

    # Each step emits the retraction of the old variant and the addition of the new one, as a
    # one- or two-element array exploded in place, so the history is windowed once.
    def signed(which: str, sign: int) -> Column:
        return F.when(F.col(which).isNotNull(), F.struct(
            F.lit(sign).alias("sign"),
            *[F.col(f"{which}.{c}").alias(c) for c in ("productSku", *out_cols[6:])],
        ))

    moves = steps.select(
        "variantSku", "feed", "partition", "offset",
        F.explode(F.array_compact(F.array(signed("prev", -1), signed("cv", 1)))).alias("m"),
    )
    return moves.select(
        "variantSku", F.col("m.productSku").alias("productSku"), F.col("m.sign").alias("sign"),
        "feed", "partition", "offset", *[F.col(f"m.{c}").alias(c) for c in out_cols[6:]],
    )


def product_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records of the five product feeds, each with its reasons."""
    feeds = Feeds(spark, base_dir)
    return quarantine({f: feeds.log(f) for f in PRODUCT_FEEDS})
