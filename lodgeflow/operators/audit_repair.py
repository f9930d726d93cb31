"""Finding the change rows that the audit log lacks, so that it agrees with the stored tables again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.audit_json import booking_image, rate_new
from lodgeflow.operators.audit import last_rows, payload
from lodgeflow.operators.stays import live_bookings

_NUMBERS = ("unitId", "price", "rate", "birthYear")
_BOOKING_KEYS = ("unitId", "checkin", "checkout", "price", "firstName", "lastName", "email", "phone", "birthMonth",
                 "birthYear")
_RATE_KEYS = ("unitId", "date", "rate")


def _missing_changes(entity_type: str, logged: DataFrame, stored: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Change rows for the entities whose last logged payload differs from the stored one in ``keys``."""
    last = (last_rows(logged, ["entity_id"], ["action", "new_values"]).filter(F.col("action") != "Delete")
            .select("entity_id", F.lit(True).alias("_logged"), F.col("new_values").alias("old_values")))
    both = last.join(stored.withColumn("_stored", F.lit(True)), "entity_id", "full_outer")
    both = both.withColumn("_old", payload("old_values")).withColumn("_new", payload("new_values"))
    differs = F.lit(False)
    for key in keys:
        old, new = (F.col(side)[key] for side in ("_old", "_new"))
        if key in _NUMBERS:
            old, new = old.try_cast("decimal(38,10)"), new.try_cast("decimal(38,10)")
        differs = differs | ~old.eqNullSafe(new)
    action = (F.when(F.col("_logged").isNull(), F.lit("Insert")).when(F.col("_stored").isNull(), F.lit("Delete"))
              .when(differs, F.lit("Update")))
    readable = F.from_json("old_values", "map<string,string>").isNotNull()  # what can't be read counts as null
    return both.withColumn("action", action).filter(F.col("action").isNotNull()).select(
        F.lit(entity_type).alias("entity_type"), "entity_id", "action", F.when(readable, F.col("old_values")).alias("old_values"),
        "new_values")


def missing_changes(audit_log: DataFrame, bookings: DataFrame, rates: DataFrame) -> DataFrame:
    """One change row per booking or rate whose last logged state is not the stored one.

    Soft-deleted bookings count as gone.  Booking ids compare ignoring case and come back in upper
    case.  With these rows appended as the latest changes, nothing is missing any more.
    """
    is_booking = F.col("entity_type") == "Booking"
    stored_bookings = live_bookings(bookings).select(F.upper("booking_id").alias("entity_id"),
                                                     booking_image().alias("new_values"))
    stored_rates = rates.select(F.col("rate_id").cast("string").alias("entity_id"), rate_new(
        F.col("unit_id"), F.col("rate_date"), F.col("nightly_rate"), F.lit(None).cast("string")).alias("new_values"))
    logged_bookings = audit_log.filter(is_booking).withColumn("entity_id", F.upper("entity_id"))
    return (_missing_changes("Booking", logged_bookings, stored_bookings, _BOOKING_KEYS)
            .unionByName(_missing_changes("Rate", audit_log.filter(F.col("entity_type") == "Rate"), stored_rates,
                                          _RATE_KEYS)))
