"""Declared schemas of every feed, the enum domains, and which fields may be null.

Every feed is a keyed log exported from a topic: ``key, value, ts, partition, offset``.
``value`` is the record (null is a tombstone). Schemas are declared here and never inferred.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
TS = TimestampType()

# ---- products -------------------------------------------------------------------------------

PRODUCT_DESCRIPTION = _struct(
    ("productSku", S), ("name", S), ("description", S), ("category", S), ("brand", S),
    ("createdAt", TS), ("updatedAt", TS),
)
PRODUCT_ATTRIBUTE = _struct(
    ("attributeId", S), ("productSku", S), ("attributeName", S), ("attributeValue", S),
)
VARIANT_DETAIL = _struct(
    ("variantSku", S), ("productSku", S), ("variant", MapType(S, S, True)),
)
DISCOUNT = _struct(("discountPrice", DoubleType()), ("validFrom", TS), ("validTo", TS))
VARIANT_PRICE = _struct(
    ("variantSku", S), ("currency", S), ("price", DoubleType()), ("discount", DISCOUNT),
)
VARIANT_STOCK = _struct(
    ("variantSku", S), ("stockLevel", IntegerType()), ("availabilityStatus", S),
    ("lastUpdated", TS),
)

# ---- air travel -----------------------------------------------------------------------------

AIRPORT_TRANSLATION = _struct(("languageCode", S), ("name", S), ("city", S), ("country", S))
AIRPORT = _struct(
    ("airportCode", S), ("nameEnglish", S), ("cityEnglish", S), ("countryEnglish", S),
    ("translations", ArrayType(AIRPORT_TRANSLATION, True)),
)
FLIGHT = _struct(
    ("flightNumber", S), ("departureDate", S), ("airline", S), ("departureAirport", S),
    ("arrivalAirport", S), ("departureTime", S), ("arrivalTime", S), ("flightCategory", S),
)
BOOKING = _struct(
    ("bookingId", S), ("userId", S), ("flightNumber", S), ("departureDate", S),
    ("seatNumber", S), ("reservationCode", S), ("flightClass", S), ("status", S),
    ("email", S), ("phoneNumber", S), ("deviceID", S), ("preferredLanguage", S),
    ("contactPreference", S),
)
FLIGHT_STATUS_UPDATE = _struct(
    ("eventId", S), ("flightNumber", S), ("departureDate", S), ("status", S),
    ("newDepartureTime", S), ("newArrivalTime", S), ("delayMinutes", IntegerType()),
    ("remarks", S),
)
DEPARTURE_UPDATE = _struct(
    ("flightNumber", S), ("departureDate", S), ("status", S), ("baggageDropDesk", S),
    ("delayMinutes", IntegerType()), ("newGate", S), ("newDepartureTime", S),
)
BAGGAGE_SCAN = _struct(
    ("trackingId", S), ("baggageId", S), ("flightNumber", S), ("departureDate", S),
    ("scanTime", S), ("airportCode", S), ("location", S), ("status", S),
)


def envelope(value: StructType) -> StructType:
    """The log envelope around a record type."""
    return StructType([
        StructField("key", S, True),
        StructField("value", value, True),
        StructField("ts", TS, True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
    ])


# Value schema of each feed, by table name.
FEED_VALUES: dict[str, StructType] = {
    "product_descriptions": PRODUCT_DESCRIPTION,
    "product_attributes": PRODUCT_ATTRIBUTE,
    "variant_details": VARIANT_DETAIL,
    "variant_prices": VARIANT_PRICE,
    "variant_stock": VARIANT_STOCK,
    "airports": AIRPORT,
    "flights": FLIGHT,
    "bookings": BOOKING,
    "flight_status_updates": FLIGHT_STATUS_UPDATE,
    "departure_updates": DEPARTURE_UPDATE,
    "baggage_scans": BAGGAGE_SCAN,
}

PRODUCT_FEEDS = (
    "product_descriptions", "product_attributes", "variant_details", "variant_prices",
    "variant_stock",
)
TRAVEL_FEEDS = (
    "airports", "flights", "bookings", "flight_status_updates", "departure_updates",
    "baggage_scans",
)

# ---- enum domains (symbols of the source schemas, in their declared order) -------------------

AVAILABILITY_STATUS = ("IN_STOCK", "OUT_OF_STOCK", "PREORDER")
FLIGHT_CATEGORY = (
    "PASSENGER", "FREIGHT", "GOVERNMENT", "PRIVATE_JET", "MILITARY", "EMERGENCY", "OTHER",
)
FLIGHT_STATUS = ("ON_TIME", "DELAYED", "CANCELLED", "IN_AIR", "LANDED", "DIVERTED")
DEPARTURE_STATUS = ("ON_TIME", "DELAYED", "CANCELLED", "BOARDING", "DEPARTED")
FLIGHT_CLASS = ("ECONOMY", "BUSINESS", "FIRST")
BOOKING_STATUS = ("BOOKED", "CHECKED_IN", "CANCELLED_BY_USER", "CANCELLED_BY_AIRLINE")
CONTACT_PREFERENCE = ("EMAIL", "SMS", "PUSH_NOTIFICATION")
BAGGAGE_STATUS = (
    "DROPPED_OFF", "LOADED_ON_FLIGHT", "UNLOADED_FROM_FLIGHT", "IN_TRANSIT_TO_CONNECTION",
    "LOADED_ON_CONNECTION_FLIGHT", "UNLOADED_FROM_CONNECTION_FLIGHT", "ON_BAGGAGE_BELT",
    "HOLD_NOT_COLLECTED",
)

# Booking statuses that keep a booking in the per-flight store.
LIVE_BOOKING_STATUS = ("BOOKED", "CHECKED_IN")

# Fields a record may leave null, per feed. Every other field is required.
NULLABLE_FIELDS: dict[str, frozenset[str]] = {
    "product_descriptions": frozenset({"brand"}),
    "product_attributes": frozenset(),
    "variant_details": frozenset(),
    "variant_prices": frozenset({
        "discount.discountPrice", "discount.validFrom", "discount.validTo",
    }),
    "variant_stock": frozenset(),
    "airports": frozenset(),
    "flights": frozenset(),
    "bookings": frozenset({"email", "phoneNumber", "deviceID", "preferredLanguage"}),
    "flight_status_updates": frozenset({
        "newDepartureTime", "newArrivalTime", "delayMinutes", "remarks",
    }),
    "departure_updates": frozenset({
        "baggageDropDesk", "delayMinutes", "newGate", "newDepartureTime",
    }),
    "baggage_scans": frozenset(),
}

# Enum-typed fields, per feed.
ENUM_FIELDS: dict[str, dict[str, tuple[str, ...]]] = {
    "product_descriptions": {},
    "product_attributes": {},
    "variant_details": {},
    "variant_prices": {},
    "variant_stock": {"availabilityStatus": AVAILABILITY_STATUS},
    "airports": {},
    "flights": {"flightCategory": FLIGHT_CATEGORY},
    "bookings": {
        "flightClass": FLIGHT_CLASS,
        "status": BOOKING_STATUS,
        "contactPreference": CONTACT_PREFERENCE,
    },
    "flight_status_updates": {"status": FLIGHT_STATUS},
    "departure_updates": {"status": DEPARTURE_STATUS},
    "baggage_scans": {"status": BAGGAGE_STATUS},
}
