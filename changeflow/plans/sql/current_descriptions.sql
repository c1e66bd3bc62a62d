-- Latest valid description record per record key (highest offset); a tombstone deletes it.
WITH valid AS (
    SELECT * FROM product_descriptions WHERE (value IS NULL OR (value.productSku IS NOT NULL AND value.name IS NOT NULL AND value.description IS NOT NULL AND value.category IS NOT NULL AND value.createdAt IS NOT NULL AND value.updatedAt IS NOT NULL))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn FROM valid
)
SELECT key AS productSku, value.name AS name, value.description AS description,
       value.category AS category, value.brand AS brand, value.createdAt AS createdAt,
       value.updatedAt AS updatedAt, ts, "offset"
FROM ranked
WHERE rn = 1 AND value IS NOT NULL
