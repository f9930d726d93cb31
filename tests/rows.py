"""Small hand-built tables for worked examples (made-up rows, for tests only)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

D = dt.date
TS = dt.datetime(2026, 1, 1, 12, 0, 0)

UNITS_SCHEMA = "unit_id bigint, property_id bigint, unit_label string, is_active boolean, created_at timestamp_ntz"
PROPERTIES_SCHEMA = "property_id bigint, name string, short_code string, created_at timestamp_ntz"
BOOKINGS_SCHEMA = ("booking_id string, unit_id bigint, check_in date, check_out date, "
                   "total_price decimal(10,2), first_name string, last_name string, email string, "
                   "phone string, birth_month string, birth_year smallint, is_deleted boolean, "
                   "created_by string, created_at timestamp_ntz, modified_by string, modified_at timestamp_ntz")
RATES_SCHEMA = ("rate_id bigint, unit_id bigint, rate_date date, nightly_rate decimal(10,2), "
                "created_by string, created_at timestamp_ntz")


def units(spark):
    rows = [(1, 1, "108", True, TS), (2, 1, "124", True, TS), (3, 1, "224", True, TS),
            (4, 1, "9", False, TS)]
    return spark.createDataFrame(rows, UNITS_SCHEMA)


def properties(spark):
    return spark.createDataFrame([(1, "Harbor House", "HH", TS)], PROPERTIES_SCHEMA)


def booking(bid, unit, cin, cout, price, deleted=False, first="Ann", last=None, email=None):
    return (bid, unit, cin, cout, None if price is None else Decimal(price), first, last, email,
            None, None, None, deleted, "staff@example.test", TS, None, None)


def bookings(spark, extra=()):
    rows = [
        booking("b1", 1, D(2026, 1, 30), D(2026, 2, 2), "350.00"),
        booking("b2", 1, D(2026, 2, 1), D(2026, 2, 3), "200.00"),
        booking("b3", 2, D(2026, 2, 10), D(2026, 2, 11), "0.00"),
        booking("b4", 2, D(2026, 3, 1), D(2026, 3, 3), None),
        booking("b5", 3, D(2026, 2, 27), D(2026, 3, 1), "90.50", deleted=True),
        booking("b6", 3, D(2026, 12, 29), D(2027, 1, 4), "100.01"),
        booking("b7", 4, D(2028, 2, 28), D(2028, 3, 1), "80.00"),
        # an exact stored copy, a zero-night stay and a reversed stay
        booking("b1", 1, D(2026, 1, 30), D(2026, 2, 2), "350.00"),
        booking("z0", 1, D(2026, 5, 1), D(2026, 5, 1), "10.00"),
        booking("z1", 1, D(2026, 5, 3), D(2026, 5, 1), "10.00"),
    ] + list(extra)
    return spark.createDataFrame(rows, BOOKINGS_SCHEMA)


def rates(spark, extra=()):
    rows = [(1, 1, D(2026, 1, 30), Decimal("100.00"), "admin@example.test", TS),
            (2, 1, D(2026, 1, 31), Decimal("120.00"), "admin@example.test", TS),
            (3, 1, D(2026, 2, 1), Decimal("130.00"), "admin@example.test", TS),
            (4, 2, D(2026, 2, 10), Decimal("0.00"), "admin@example.test", TS),
            (5, 3, D(2026, 2, 27), Decimal("90.50"), "admin@example.test", TS)] + list(extra)
    return spark.createDataFrame(rows, RATES_SCHEMA)
