"""Product jobs: each reads the five product feeds under ``base_dir`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.plans import availability
from changeflow.plans import products as plan
from changeflow.plans.products import ProductLogs


def current_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest description per productSku, deletes applied."""
    return plan.current_descriptions(ProductLogs.read(spark, base_dir))


def current_variant_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest detail per variantSku, deletes applied."""
    return plan.current_variant_details(ProductLogs.read(spark, base_dir))


def current_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest price and discount per variantSku, deletes applied."""
    return plan.current_prices(ProductLogs.read(spark, base_dir))


def current_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stock level and availability per variantSku, deletes applied."""
    return plan.current_stock(ProductLogs.read(spark, base_dir))


def product_attribute_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's attributes: last event per (productSku, attributeId)."""
    return plan.product_attribute_map(ProductLogs.read(spark, base_dir))


def attribute_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attribute event of each product, in event order."""
    return plan.attribute_history(ProductLogs.read(spark, base_dir))


def attribute_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attribute values written several ways under one normal form."""
    return plan.attribute_spelling_variants(ProductLogs.read(spark, base_dir))


def variant_price_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current price joined with current stock per variantSku."""
    return plan.variant_price_stock(ProductLogs.read(spark, base_dir))


def complete_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail, price and stock joined into the nine-field variant record."""
    return plan.complete_variants(ProductLogs.read(spark, base_dir))


def product_variant_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each product's complete variants as one sorted list."""
    return plan.product_variant_lists(ProductLogs.read(spark, base_dir))


def products_with_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current descriptions left-joined with attribute maps."""
    return plan.products_with_attributes(ProductLogs.read(spark, base_dir))


def product_full_context(
    spark: SparkSession, base_dir: str, as_of: str = plan.DEFAULT_AS_OF
) -> DataFrame:
    """Current nested document of every product."""
    return plan.product_full_context(ProductLogs.read(spark, base_dir), as_of)


def product_json_documents(
    spark: SparkSession, base_dir: str, as_of: str = plan.DEFAULT_AS_OF
) -> DataFrame:
    """Every current product document as one JSON text."""
    return plan.product_json_documents(ProductLogs.read(spark, base_dir), as_of)


def product_price_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and currency: price range and variants in stock."""
    return plan.product_price_range(ProductLogs.read(spark, base_dir))


def price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price median and 90th percentile per currency and category."""
    return plan.price_quantiles_approx(ProductLogs.read(spark, base_dir))


def orphan_product_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current records the product job ignores, by kind."""
    return plan.orphan_product_records(ProductLogs.read(spark, base_dir))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every variant price."""
    return plan.price_history(ProductLogs.read(spark, base_dir))


def stock_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every variant's stock."""
    return plan.stock_history(ProductLogs.read(spark, base_dir))


def prices_as_of(spark: SparkSession, base_dir: str, **times: str) -> DataFrame:
    """The price table as it stood at the instant ``as_of``."""
    return plan.prices_as_of(ProductLogs.read(spark, base_dir), **times)


def product_changelog(spark: SparkSession, base_dir: str, **times: str) -> DataFrame:
    """Product changes between the instants ``t1`` and ``t2`` as upserts and deletes."""
    return plan.product_changelog(ProductLogs.read(spark, base_dir), **times)


def variant_moves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variant change history re-keyed by product as retractions and additions."""
    return plan.variant_moves(ProductLogs.read(spark, base_dir))


def product_table_merge(spark: SparkSession, base_dir: str, **times: str) -> DataFrame:
    """The product table built up to the instant ``cut``, then kept by merging later increments."""
    return plan.product_table_merge(spark, ProductLogs.read(spark, base_dir), **times)


def product_feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected records of the five product feeds with their reasons."""
    return plan.product_feed_quarantine(spark, base_dir)


def product_availability(spark: SparkSession, base_dir: str, **times: str) -> DataFrame:
    """How long each product was listed and could be bought between the instants ``t1`` and ``t2``."""
    return availability.product_availability(ProductLogs.read(spark, base_dir), **times)


def discount_prior_prices(spark: SparkSession, base_dir: str, **options: str | int) -> DataFrame:
    """The lowest price in the ``days`` before each discount that runs at ``as_of``."""
    return availability.discount_prior_prices(ProductLogs.read(spark, base_dir), **options)
