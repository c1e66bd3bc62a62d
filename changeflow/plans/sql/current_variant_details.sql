-- Latest valid detail record per record key (highest offset); a tombstone deletes the key.
WITH valid AS (
    SELECT * FROM variant_details WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.productSku IS NOT NULL AND value.variant IS NOT NULL))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM valid
)
SELECT key AS variantSku, value.productSku AS productSku, value.variant AS variant, ts, "offset"
FROM ranked
WHERE rn = 1 AND value IS NOT NULL
