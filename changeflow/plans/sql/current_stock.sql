-- Latest valid stock record per record key (highest offset); a tombstone deletes the key.
WITH valid AS (
    SELECT * FROM variant_stock WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.stockLevel IS NOT NULL AND value.availabilityStatus IS NOT NULL AND value.lastUpdated IS NOT NULL AND value.availabilityStatus IN ('IN_STOCK', 'OUT_OF_STOCK', 'PREORDER')))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM valid
)
SELECT key AS variantSku, value.stockLevel AS stockLevel,
       value.availabilityStatus AS availabilityStatus, value.lastUpdated AS lastUpdated,
       ts, "offset"
FROM ranked
WHERE rn = 1 AND value IS NOT NULL
