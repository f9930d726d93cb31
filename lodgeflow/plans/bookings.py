"""Jobs over stored bookings and rates: lists, prices and booking analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import (cancellations, forecasting, guests, listings, offers, overbooking, pricing, rate_checks,
                                 rate_suggestions, reassignment, request_choice, stay_analytics, verdicts)
from lodgeflow.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 6, 15)
SEASON_START = dt.date(2025, 7, 1)


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def bookings_in_window(spark: SparkSession, base_dir: str, property_id: int | None = None,
                       start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    return listings.bookings_in_window(*_t(spark, base_dir, "bookings", "rental_units"),
                                       property_id=property_id, start=start, end=end)


def rates_in_window(spark: SparkSession, base_dir: str, unit_id: int | None = None,
                    property_id: int | None = None, start: dt.date | None = None,
                    end: dt.date | None = None) -> DataFrame:
    return listings.rates_in_window(*_t(spark, base_dir, "rates", "rental_units"), unit_id=unit_id,
                                    property_id=property_id, start=start, end=end)


def upcoming_movements(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF,
                       days: int = 14, property_id: int | None = None) -> DataFrame:
    return listings.upcoming_movements(*_t(spark, base_dir, "bookings", "rental_units"), as_of=as_of,
                                       days=days, property_id=property_id)


def property_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.property_catalog(*_t(spark, base_dir, "lodging_properties", "rental_units"))


def inactive_unit_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return listings.inactive_unit_bookings(*_t(spark, base_dir, "bookings", "rental_units"))


def stay_auto_price(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.stay_auto_price(*_t(spark, base_dir, "bookings", "rates"))


def stay_quote_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.stay_quote_preview(*_t(spark, base_dir, "bookings", "rates"))


def stored_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.stored_price_drift(*_t(spark, base_dir, "bookings", "rates"))


def unpriced_stay_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    return pricing.unpriced_stay_nights(*_t(spark, base_dir, "bookings", "rates"))


def booking_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.booking_lead_times(*_t(spark, base_dir, "bookings", "rental_units"))


def length_of_stay_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.length_of_stay_mix(*_t(spark, base_dir, "bookings", "rental_units"))


def cancellations_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.cancellations_by_month(*_t(spark, base_dir, "bookings", "rental_units"))


def daily_movements(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.daily_movements(*_t(spark, base_dir, "bookings", "rental_units"))


def guest_stay_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.guest_stay_history(*_t(spark, base_dir, "bookings"))


def approx_distinct_guests(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.approx_distinct_guests(*_t(spark, base_dir, "bookings", "rental_units"))


def approx_stay_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.approx_stay_length_quantiles(*_t(spark, base_dir, "bookings", "rental_units"))


def approx_rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.approx_rate_quantiles(*_t(spark, base_dir, "rates", "rental_units"))


def rate_coverage_by_unit_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.rate_coverage_by_unit_month(*_t(spark, base_dir, "rates", "rental_units"))


def double_booking_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.double_booking_conflicts(*_t(spark, base_dir, "bookings"))


def vacant_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.vacant_gaps(*_t(spark, base_dir, "bookings"))


def peak_nights_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.peak_nights_top10(*_t(spark, base_dir, "bookings", "rental_units"))


def stay_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return stay_analytics.stay_chains(*_t(spark, base_dir, "bookings", "rental_units"))


def cancellation_risk_scores(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Risk that each upcoming live stay is cancelled, learnt from stays that already arrived."""
    return forecasting.cancellation_risk_scores(*_t(spark, base_dir, "bookings", "rental_units", "booking_terms"), as_of=as_of)


def occupancy_forecast(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF, horizon: int = 6,
                       history: int = 12) -> DataFrame:
    """Booked nights per unit for the months after as_of: on the books plus typical pickup."""
    return forecasting.occupancy_forecast(*_t(spark, base_dir, "bookings", "rental_units"), as_of=as_of,
                                          horizon=horizon, history=history)


def reassign_double_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Another free unit of the property for stays whose unit is booked twice."""
    return reassignment.reassign_double_bookings(*_t(spark, base_dir, "bookings", "rental_units"))


def guest_identities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which registration cards belong to the same guest."""
    return guests.guest_identities(*_t(spark, base_dir, "guest_cards"))


def best_request_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the stays asked for, those that fit around the stored ones and earn each unit the most."""
    requests, actors, units, stored, rates = _t(spark, base_dir, "booking_requests", "actors", "rental_units", "bookings", "rates")
    return request_choice.best_request_set(verdicts.judge_booking_requests(requests, actors, units), stored, rates)


def overbooking_limits(spark: SparkSession, base_dir: str, as_of: dt.date = SEASON_START, risk: float = 0.1) -> DataFrame:
    """How many further stays each property can accept per night at a given risk of running out of units."""
    return overbooking.overbooking_limits(*_t(spark, base_dir, "bookings", "rental_units", "booking_terms"), as_of=as_of, risk=risk)


def cancellation_curve(spark: SparkSession, base_dir: str, as_of: dt.date = SEASON_START) -> DataFrame:
    """Share of bookings not yet cancelled by days since booking, per channel."""
    return cancellations.cancellation_curve(*_t(spark, base_dir, "bookings", "booking_terms"), as_of=as_of)


def cheapest_free_windows(spark: SparkSession, base_dir: str, as_of: dt.date = SEASON_START, nights: int = 3) -> DataFrame:
    """The cheapest coming run of free, priced nights of each active unit."""
    return offers.cheapest_free_windows(*_t(spark, base_dir, "rental_units", "bookings", "rates"), as_of=as_of, nights=nights)


def unusual_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored rates far from what their unit usually costs on that weekday."""
    return rate_checks.unusual_rates(*_t(spark, base_dir, "rates"))


def suggest_missing_rates(spark: SparkSession, base_dir: str, start: dt.date = SEASON_START,
                          end: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """A nightly rate for every coming night on which an active unit has none."""
    return rate_suggestions.suggest_missing_rates(*_t(spark, base_dir, "rates", "rental_units"), start=start, end=end)
