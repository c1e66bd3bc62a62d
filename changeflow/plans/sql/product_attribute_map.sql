-- Per (productSku, attributeId) named in a valid event: the last event and the event count.
WITH events AS (
    SELECT DISTINCT ON (partition, "offset") partition, "offset", value
    FROM product_attributes WHERE value IS NOT NULL AND (value IS NULL OR (value.attributeId IS NOT NULL AND value.productSku IS NOT NULL AND value.attributeName IS NOT NULL AND value.attributeValue IS NOT NULL))
)
SELECT value.productSku AS productSku, value.attributeId AS attributeId,
       arg_max(value.attributeName, "offset") AS attributeName,
       arg_max(value.attributeValue, "offset") AS attributeValue,
       count(*) AS n_events
FROM events
GROUP BY ALL
