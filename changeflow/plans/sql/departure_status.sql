-- Per record key: last status; each optional field's last non-null value in offset order.
WITH recs AS (
    SELECT DISTINCT ON (partition, "offset") *
    FROM departure_updates WHERE value IS NOT NULL AND key IS NOT NULL AND (value IS NULL OR (value.flightNumber IS NOT NULL AND value.departureDate IS NOT NULL AND value.status IS NOT NULL AND value.status IN ('ON_TIME', 'DELAYED', 'CANCELLED', 'BOARDING', 'DEPARTED')))
)
SELECT key AS flight_key,
       arg_max(value.flightNumber, "offset") AS flightNumber,
       arg_max(value.departureDate, "offset") AS departureDate,
       arg_max(value.status, "offset") AS status,
       arg_max(value.baggageDropDesk, "offset") FILTER (WHERE value.baggageDropDesk IS NOT NULL)
           AS baggageDropDesk,
       arg_max(value.delayMinutes, "offset") FILTER (WHERE value.delayMinutes IS NOT NULL)
           AS delayMinutes,
       arg_max(value.newGate, "offset") FILTER (WHERE value.newGate IS NOT NULL) AS newGate,
       arg_max(value.newDepartureTime, "offset") FILTER (WHERE value.newDepartureTime IS NOT NULL)
           AS newDepartureTime,
       count(*) AS n_updates
FROM recs
GROUP BY key
