-- Current detail, price and stock, inner-joined on variantSku.
WITH detail AS (
    SELECT key, value FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM variant_details WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.productSku IS NOT NULL AND value.variant IS NOT NULL))
    ) WHERE rn = 1 AND value IS NOT NULL
), price AS (
    SELECT key, value FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM variant_prices WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.currency IS NOT NULL AND value.price IS NOT NULL AND value.discount IS NOT NULL))
    ) WHERE rn = 1 AND value IS NOT NULL
), stock AS (
    SELECT key, value FROM (
        SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
        FROM variant_stock WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.stockLevel IS NOT NULL AND value.availabilityStatus IS NOT NULL AND value.lastUpdated IS NOT NULL AND value.availabilityStatus IN ('IN_STOCK', 'OUT_OF_STOCK', 'PREORDER')))
    ) WHERE rn = 1 AND value IS NOT NULL
)
SELECT d.key AS variantSku, d.value.productSku AS productSku, d.value.variant AS variant,
       p.value.currency AS currency, p.value.price AS price, p.value.discount AS discount,
       s.value.stockLevel AS stockLevel, s.value.availabilityStatus AS availabilityStatus,
       s.value.lastUpdated AS lastUpdated
FROM detail d JOIN price p ON d.key = p.key JOIN stock s ON d.key = s.key
