-- Latest valid price record per record key (highest offset); a tombstone deletes the key.
WITH valid AS (
    SELECT * FROM variant_prices WHERE (value IS NULL OR (value.variantSku IS NOT NULL AND value.currency IS NOT NULL AND value.price IS NOT NULL AND value.discount IS NOT NULL))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM valid
)
SELECT key AS variantSku, value.currency AS currency, value.price AS price,
       value.discount AS discount, ts, "offset"
FROM ranked
WHERE rn = 1 AND value IS NOT NULL
