-- Per bag: the valid scan with the greatest (scan time, trackingId), null scan times lowest.
WITH recs AS (
    SELECT value,
           CASE
               WHEN NOT regexp_matches(value.scanTime,
                    '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?$')
                   THEN NULL
               WHEN regexp_matches(value.scanTime, '(Z|[+-]\d{2}:?\d{2})$')
                   THEN try_cast(value.scanTime AS TIMESTAMPTZ)
               ELSE try_cast(value.scanTime || 'Z' AS TIMESTAMPTZ)
           END AS scan_ts
    FROM baggage_scans WHERE value IS NOT NULL AND (value IS NULL OR (value.trackingId IS NOT NULL AND value.baggageId IS NOT NULL AND value.flightNumber IS NOT NULL AND value.departureDate IS NOT NULL AND value.scanTime IS NOT NULL AND value.airportCode IS NOT NULL AND value.location IS NOT NULL AND value.status IS NOT NULL AND value.status IN ('DROPPED_OFF', 'LOADED_ON_FLIGHT', 'UNLOADED_FROM_FLIGHT', 'IN_TRANSIT_TO_CONNECTION', 'LOADED_ON_CONNECTION_FLIGHT', 'UNLOADED_FROM_CONNECTION_FLIGHT', 'ON_BAGGAGE_BELT', 'HOLD_NOT_COLLECTED')))
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY value.baggageId
                                 ORDER BY scan_ts DESC NULLS LAST, value.trackingId DESC) AS rn
    FROM recs
)
SELECT value.baggageId AS baggageId, value.trackingId AS trackingId,
       value.flightNumber AS flightNumber, value.departureDate AS departureDate, scan_ts,
       value.airportCode AS airportCode, value.location AS location, value.status AS status
FROM ranked WHERE rn = 1
