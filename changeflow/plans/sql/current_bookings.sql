-- Latest valid booking record per record key, cancelled ones included.
SELECT value.bookingId AS bookingId, value.userId AS userId, value.flightNumber AS flightNumber,
       value.departureDate AS departureDate, value.seatNumber AS seatNumber,
       value.reservationCode AS reservationCode, value.flightClass AS flightClass,
       value.status AS status, value.email AS email, value.phoneNumber AS phoneNumber,
       value.deviceID AS deviceID, value.preferredLanguage AS preferredLanguage,
       value.contactPreference AS contactPreference, ts, "offset"
FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rn
    FROM bookings WHERE key IS NOT NULL AND (value IS NULL OR (value.bookingId IS NOT NULL AND value.userId IS NOT NULL AND value.flightNumber IS NOT NULL AND value.departureDate IS NOT NULL AND value.seatNumber IS NOT NULL AND value.reservationCode IS NOT NULL AND value.flightClass IS NOT NULL AND value.status IS NOT NULL AND value.contactPreference IS NOT NULL AND value.flightClass IN ('ECONOMY', 'BUSINESS', 'FIRST') AND value.status IN ('BOOKED', 'CHECKED_IN', 'CANCELLED_BY_USER', 'CANCELLED_BY_AIRLINE') AND value.contactPreference IN ('EMAIL', 'SMS', 'PUSH_NOTIFICATION')))
) WHERE rn = 1 AND value IS NOT NULL
