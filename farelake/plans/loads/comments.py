"""Descriptions of the trip columns, stored as column comments in catalog tables."""

from __future__ import annotations

from farelake.feeds import Feed

_COLUMN_DESCRIPTIONS = {
    "unique_row_id": "Hash of the fields that identify the trip",
    "filename": "The delivered file that the row came in",
    "vendorid": "Code of the meter supplier",
    "passenger_count": "Passengers, as entered in the cab",
    "trip_distance": "Metered distance in miles",
    "ratecodeid": "Code of the tariff",
    "store_and_fwd_flag": "Y if the cab held the record before sending it, else N",
    "pulocationid": "Zone of the pickup",
    "dolocationid": "Zone of the dropoff",
    "payment_type": "Code of the payment method",
    "trip_type": "Code that tells hailed trips from booked ones",
    "fare_amount": "Fare by time and distance",
    "extra": "Rush-hour and night surcharges",
    "mta_tax": "Transit tax",
    "tip_amount": "Tip; only card tips are recorded",
    "tolls_amount": "All tolls of the trip",
    "ehail_fee": "Fee for hailing by app",
    "improvement_surcharge": "Fleet improvement surcharge",
    "congestion_surcharge": "Congestion surcharge",
    "total_amount": "Everything charged, without cash tips",
    "pickup_date": "Day of the pickup, which partitions the table",
}


def column_comments(feed: Feed) -> dict[str, str]:
    return {
        **_COLUMN_DESCRIPTIONS,
        feed.pickup: "When the meter went on",
        feed.dropoff: "When the meter went off",
    }
