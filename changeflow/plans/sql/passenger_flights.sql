-- Valid passenger flight records, one per (partition, offset), keyed by date and number.
SELECT DISTINCT ON (partition, "offset")
       partition, "offset", value.departureDate || '_' || value.flightNumber AS flight_key,
       value.flightNumber AS flightNumber, value.departureDate AS departureDate,
       value.airline AS airline, value.departureAirport AS departureAirport,
       value.arrivalAirport AS arrivalAirport, value.departureTime AS departureTime,
       value.arrivalTime AS arrivalTime, value.flightCategory AS flightCategory, ts
FROM flights
WHERE value IS NOT NULL AND value.flightCategory = 'PASSENGER' AND (value IS NULL OR (value.flightNumber IS NOT NULL AND value.departureDate IS NOT NULL AND value.airline IS NOT NULL AND value.departureAirport IS NOT NULL AND value.arrivalAirport IS NOT NULL AND value.departureTime IS NOT NULL AND value.arrivalTime IS NOT NULL AND value.flightCategory IS NOT NULL AND value.flightCategory IN ('PASSENGER', 'FREIGHT', 'GOVERNMENT', 'PRIVATE_JET', 'MILITARY', 'EMERGENCY', 'OTHER')))
