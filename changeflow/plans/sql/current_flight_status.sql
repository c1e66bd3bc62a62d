-- Per flight key (from the value): the update with the greatest (eff_ts, partition, offset).
WITH timed AS (
    SELECT *, max(ts) OVER (PARTITION BY key ORDER BY "offset"
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS eff_ts
    FROM flight_status_updates WHERE (value IS NULL OR (value.eventId IS NOT NULL AND value.flightNumber IS NOT NULL AND value.departureDate IS NOT NULL AND value.status IS NOT NULL AND value.status IN ('ON_TIME', 'DELAYED', 'CANCELLED', 'IN_AIR', 'LANDED', 'DIVERTED')))
), recs AS (
    SELECT DISTINCT ON (partition, "offset") *,
           value.departureDate || '_' || value.flightNumber AS flight_key
    FROM timed WHERE value IS NOT NULL
)
SELECT flight_key, last.eventId AS eventId, last.status AS status,
       last.newDepartureTime AS newDepartureTime, last.newArrivalTime AS newArrivalTime,
       last.delayMinutes AS delayMinutes, last.remarks AS remarks, n_updates
FROM (
    SELECT flight_key, arg_max(value, (eff_ts, partition, "offset")) AS last,
           count(*) AS n_updates
    FROM recs
    GROUP BY flight_key
)
