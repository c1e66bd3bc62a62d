-- Current records the product documents ignore: attribute pairs and complete variants of products
-- without a current description, details without a current price and stock, and price-stock
-- pairs without a current detail.
WITH desc_cur AS (
    SELECT key FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM product_descriptions WHERE (value IS NULL OR (value.productSku IS NOT NULL AND value.name IS NOT NULL AND value.description IS NOT NULL AND value.category IS NOT NULL AND value.createdAt IS NOT NULL AND value.updatedAt IS NOT NULL))
    ) WHERE rn = 1 AND value IS NOT NULL
), attr AS (
    SELECT DISTINCT value.productSku AS productSku, value.attributeId AS attributeId
    FROM product_attributes WHERE value IS NOT NULL AND value.attributeId IS NOT NULL AND value.productSku IS NOT NULL AND value.attributeName IS NOT NULL AND value.attributeValue IS NOT NULL
), details AS (
    SELECT key AS variantSku, value.productSku AS productSku FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM variant_details WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.productSku IS NOT NULL AND value.variant IS NOT NULL))
    ) WHERE rn = 1 AND value IS NOT NULL
), price AS (
    SELECT key FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM variant_prices WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.currency IS NOT NULL AND value.price IS NOT NULL AND value.discount IS NOT NULL))
    ) WHERE rn = 1 AND value IS NOT NULL
), stock AS (
    SELECT key FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM variant_stock WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.stockLevel IS NOT NULL AND value.availabilityStatus IS NOT NULL AND value.lastUpdated IS NOT NULL AND value.availabilityStatus IN ('IN_STOCK', 'OUT_OF_STOCK', 'PREORDER')))
    ) WHERE rn = 1 AND value IS NOT NULL
), ps AS (
    SELECT p.key AS variantSku FROM price p JOIN stock s ON p.key = s.key
), complete AS (
    SELECT d.variantSku, d.productSku FROM details d JOIN ps ON d.variantSku = ps.variantSku
)
SELECT 'attribute' AS kind, attributeId AS id, productSku FROM attr
WHERE productSku NOT IN (SELECT key FROM desc_cur)
UNION ALL
SELECT 'variant', variantSku, productSku FROM complete
WHERE productSku NOT IN (SELECT key FROM desc_cur)
UNION ALL
SELECT 'detail_only', variantSku, productSku FROM details
WHERE variantSku NOT IN (SELECT variantSku FROM ps)
UNION ALL
SELECT 'price_stock_only', variantSku, CAST(NULL AS VARCHAR) FROM ps
WHERE variantSku NOT IN (SELECT variantSku FROM details)
