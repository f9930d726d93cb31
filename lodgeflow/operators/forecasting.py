"""Forward-looking booking analytics: cancellation risk and occupancy forecast.

Cancellation risk is a logistic regression trained with Spark ML on stays
that have already arrived (label: soft-deleted), scored on upcoming live
stays.  A guest's cancellation history counts only their earlier stays, so a
stay never sees its own label.

The occupancy forecast is a pickup model, the usual lodging method: what is
already booked for a future month ("on the books"), plus the nights that
comparable past months gained between the same lead time and arrival.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.text import folded, guest_key
from lodgeflow.operators.ordering import running_sums
from lodgeflow.operators.stays import distinct_bookings, live_stays, stay_months
from lodgeflow.session import cut_lineage

# Features from the stay and its terms; the channel joins them as one indicator per value.
RISK_FEATURES = ["lead_days", "log_lead", "nights", "nightly_price", "price_missing", "late_entry",
                 "has_email", "has_phone", "guest_history", "guest_cancel_rate", "property_cancel_rate",
                 "month_sin", "month_cos", "deposit_paid", "deposit_share", "cancels_free", "log_free_days", "party_size",
                 "terms_missing"]


def _smoothed(hits: Column, total: Column, prior: float, weight: float = 5.0) -> Column:
    """A rate shrunk toward ``prior`` by ``weight`` pseudo-stays."""
    return (hits + F.lit(prior * weight)) / (total + F.lit(weight))


def terms_features(terms: DataFrame) -> DataFrame:
    """Per booking with stored terms: its channel, deposit, days until which cancelling is free, and party size."""
    return terms.select("booking_id", folded("channel").alias("channel"), "deposit",
                        F.col("deposit").isNotNull().cast("double").alias("deposit_paid"),
                        F.col("free_cancel_days").isNotNull().cast("double").alias("cancels_free"),
                        F.log1p(F.greatest(F.coalesce("free_cancel_days", F.lit(0)), F.lit(0))).alias("log_free_days"),
                        F.coalesce("party_size", F.lit(0)).cast("double").alias("party_size"), F.lit(0.0).alias("terms_missing"))


def risk_features(bookings: DataFrame, units: DataFrame, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per stored stay on a known unit with the model's features.

    Adds ``label`` (soft-deleted) and ``known`` (arrived before ``as_of``, so
    usable for training).  A guest's history counts only their earlier known
    stays (by check-in), so no row sees its own outcome or a later one, and so
    does the property's rate.  A booking without stored terms has the channel
    'none' and no deposit.
    """
    b = distinct_bookings(bookings, ["unit_id", "check_in", "check_out", "total_price", "email", "phone",
                                     "created_at", "is_deleted"])
    b = b.join(units.select("unit_id", "property_id"), "unit_id")
    nights = F.greatest(F.datediff("check_out", "check_in"), F.lit(1))
    lead = F.datediff("check_in", F.to_date("created_at"))
    b = b.select("booking_id", "unit_id", "property_id", "check_in", "check_out",
                 F.col("is_deleted").cast("double").alias("label"),
                 (F.col("check_in") < F.lit(as_of)).alias("known"),
                 guest_key("email").alias("guest"),
                 lead.cast("double").alias("lead_days"),
                 F.log1p(F.greatest(lead, F.lit(0))).alias("log_lead"),
                 nights.cast("double").alias("nights"),
                 F.coalesce(F.col("total_price") / nights, F.lit(0)).cast("double").alias("nightly_price"),
                 F.col("total_price").isNull().cast("double").alias("price_missing"),
                 (lead < 0).cast("double").alias("late_entry"),
                 F.col("email").isNotNull().cast("double").alias("has_email"),
                 F.col("phone").isNotNull().cast("double").alias("has_phone"),
                 F.sin(F.month("check_in") * F.lit(6.283185307179586 / 12)).alias("month_sin"),
                 F.cos(F.month("check_in") * F.lit(6.283185307179586 / 12)).alias("month_cos"), "total_price")
    share = F.coalesce(F.try_divide("deposit", "total_price"), F.lit(0)).cast("double")
    b = (b.join(terms_features(terms), "booking_id", "left").withColumn("deposit_share", F.least(share, F.lit(1.0)))
          .fillna(1.0, ["terms_missing"]).fillna(0.0, ["deposit_paid", "cancels_free", "log_free_days", "party_size"])
          .fillna("none", ["channel"]).drop("deposit", "total_price"))
    known = b.filter("known")
    prior = known.select(F.avg("label")).scalar()
    # earlier known stays of the same property and of the same guest, summed over check-in day ranges so one
    # with very many stays is still spread over many tasks
    counted = (b.withColumn("_day", F.datediff("check_in", F.lit("1970-01-01").cast("date")))
                .withColumn("_k", F.col("known").cast("int"))
                .withColumn("_kl", F.when(F.col("known"), F.col("label")).otherwise(F.lit(0.0))))
    counted = running_sums(counted, ["property_id"], "_day", {"p_n": "_k", "p_hits": "_kl"}, by_value=True)
    with_guest = running_sums(counted.filter(F.col("guest").isNotNull()), ["guest"], "_day",
                              {"_n": "_k", "_hits": "_kl"}, by_value=True)
    no_guest = counted.filter(F.col("guest").isNull()).withColumn("_n", F.lit(0).cast("bigint")) \
                      .withColumn("_hits", F.lit(0.0))
    with_guest = with_guest.unionByName(no_guest).drop("_day", "_k", "_kl")
    return (with_guest
            .withColumn("guest_history", F.col("_n").cast("double"))
            .withColumn("guest_cancel_rate", _smoothed(F.col("_hits"), F.col("_n"), prior))
            .withColumn("property_cancel_rate",
                        _smoothed(F.col("p_hits"), F.col("p_n"), prior))
            .drop("_n", "_hits", "p_n", "p_hits"))


def fit_risk_model(training: DataFrame, max_iter: int = 50, reg: float = 0.01):
    """A fitted Spark ML pipeline (channel indicators, assembler, scaler, logistic regression).

    The training rows are stored first, so that the passes over them don't repeat the work behind them.
    """
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_number", handleInvalid="keep"),
        OneHotEncoder(inputCol="channel_number", outputCol="channel_is", handleInvalid="keep"),
        VectorAssembler(inputCols=[*RISK_FEATURES, "channel_is"], outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)])
    return pipeline.fit(cut_lineage(training.select("label", "channel", *RISK_FEATURES)))


def score(model, rows: DataFrame) -> DataFrame:
    return model.transform(rows).withColumn("risk_score", vector_to_array("probability")[1])


def cancellation_risk_scores(bookings: DataFrame, units: DataFrame, terms: DataFrame, as_of: dt.date) -> DataFrame:
    """Upcoming live stays (arriving on or after ``as_of``) with their cancellation risk."""
    features = risk_features(bookings, units, terms, as_of)
    model = fit_risk_model(features.filter("known"))
    upcoming = features.filter(~F.col("known") & (F.col("label") == 0) & (F.col("check_out") > F.col("check_in")))
    return (score(model, upcoming)
            .select("booking_id", "property_id", "unit_id", "check_in", "check_out", "risk_score"))


def _month_start(day: dt.date, shift: int) -> dt.date:
    y, m = divmod(day.month - 1 + shift, 12)
    return dt.date(day.year + y, m + 1, 1)


def occupancy_forecast(bookings: DataFrame, units: DataFrame, as_of: dt.date, horizon: int = 6,
                       history: int = 12) -> DataFrame:
    """Booked nights per unit for each of the ``horizon`` months after as_of's month.

    on_the_books: nights in the month from live stays created by ``as_of``.
    pickup: over the ``history`` months before as_of's month, the mean of
    (final nights - nights on the books the same number of days before the
    month started); months without activity count as 0.
    forecast_nights = on_the_books + pickup.
    """
    if horizon < 1 or history < 1:
        raise ValueError("horizon and history must be at least 1")
    targets = [(h, _month_start(as_of, h)) for h in range(1, horizon + 1)]
    leads = {h: (start - as_of).days for h, start in targets}
    pasts = [_month_start(as_of, -k) for k in range(1, history + 1)]

    lo, hi = pasts[-1], targets[-1][1]
    # the window filter sits below the dedupe (copies are identical) so it reaches the scan
    in_window = bookings.filter((F.col("check_out") > F.lit(lo)) & (F.col("check_in") < F.lit(_month_start(hi, 1))))
    stays = live_stays(in_window.join(units.select("unit_id"), "unit_id", "left_semi"),
                       ["unit_id", "check_in", "check_out", "total_price", "created_at"])
    pieces = (stay_months(stays).withColumn("created", F.to_date("created_at"))
              .select("unit_id", "month_start", "nights_in_month", "created"))

    horizon_of = F.create_map(*[x for h, start in targets for x in (F.lit(start), F.lit(h))])
    future = (pieces.filter(F.col("month_start").isin([s for _, s in targets]) & (F.col("created") <= F.lit(as_of)))
              .groupBy("unit_id", "month_start").agg(F.sum("nights_in_month").alias("on_the_books"))
              .withColumn("months_ahead", horizon_of[F.col("month_start")]))

    lead_of = F.create_map(*[x for h in leads for x in (F.lit(h), F.lit(leads[h]))])
    past = (pieces.filter(F.col("month_start").isin(pasts))
            .withColumn("months_ahead", F.explode(F.array(*[F.lit(h) for h, _ in targets])))
            .withColumn("known_then", F.col("created") <= F.date_sub("month_start", lead_of[F.col("months_ahead")])))
    pickup = (past.groupBy("unit_id", "months_ahead")
              .agg(((F.sum("nights_in_month") - F.sum(F.when(F.col("known_then"), F.col("nights_in_month"))
                                                         .otherwise(0))) / F.lit(history)).alias("pickup")))

    grid = units.select("unit_id", F.explode(F.array(*[F.struct(F.lit(h).alias("months_ahead"),
                                                                 F.lit(s).alias("month_start"))
                                                       for h, s in targets])).alias("t")) \
        .select("unit_id", "t.months_ahead", "t.month_start")
    out = (grid.join(future.drop("month_start"), ["unit_id", "months_ahead"], "left")
           .join(pickup, ["unit_id", "months_ahead"], "left"))
    on_books = F.coalesce(F.col("on_the_books"), F.lit(0)).cast("bigint")
    return out.select("unit_id", F.year("month_start").alias("year"), F.month("month_start").alias("month"),
                      F.col("months_ahead").cast("int"), on_books.alias("on_the_books"),
                      (on_books + F.coalesce(F.col("pickup"), F.lit(0.0))).cast("double").alias("forecast_nights"))

