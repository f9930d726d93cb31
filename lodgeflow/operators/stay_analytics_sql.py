"""Reference SQL (DuckDB dialect) for the booking analytics, used as test oracles."""

_LIVE_ON_UNITS = """
live AS (
    SELECT DISTINCT b.booking_id, b.unit_id, u.property_id, b.check_in, b.check_out,
           b.total_price, b.created_at, b.email
    FROM bookings b JOIN rental_units u ON u.unit_id = b.unit_id
    WHERE NOT b.is_deleted
)
"""

BOOKING_LEAD_TIMES_SQL = f"""
WITH {_LIVE_ON_UNITS},
leads AS (SELECT property_id, year(check_in) AS year, month(check_in) AS month,
                 date_diff('day', CAST(created_at AS DATE), check_in) AS lead_days FROM live)
SELECT property_id, year, month, count(*) AS bookings, avg(lead_days) AS mean_lead,
       CAST(quantile_disc(lead_days, 0.5) AS INTEGER) AS median_lead,
       CAST(max(lead_days) AS INTEGER) AS max_lead, count(*) FILTER (WHERE lead_days < 0) AS late_entries
FROM leads GROUP BY ALL
"""

LENGTH_OF_STAY_MIX_SQL = f"""
WITH {_LIVE_ON_UNITS}
SELECT property_id, year(check_in) AS year, CAST(date_diff('day', check_in, check_out) AS INTEGER) AS nights,
       count(*) AS stays, CAST(sum(total_price) AS DECIMAL(20,2)) AS revenue
FROM live WHERE check_out > check_in GROUP BY ALL
"""

CANCELLATIONS_BY_MONTH_SQL = """
WITH b AS (SELECT DISTINCT booking_id, unit_id, check_in, is_deleted FROM bookings)
SELECT u.property_id, year(b.check_in) AS year, month(b.check_in) AS month, count(*) AS bookings,
       count(*) FILTER (WHERE b.is_deleted) AS deleted,
       count(*) FILTER (WHERE b.is_deleted) / count(*) AS deleted_share
FROM b JOIN rental_units u USING (unit_id) GROUP BY ALL
"""

DAILY_MOVEMENTS_SQL = f"""
WITH {_LIVE_ON_UNITS},
s AS (SELECT * FROM live WHERE check_out > check_in),
ev AS (
    SELECT property_id, check_in AS day, 1 AS a, 0 AS d, 0 AS h FROM s
    UNION ALL SELECT property_id, check_out, 0, 1, 0 FROM s
    UNION ALL SELECT property_id, CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE),
                     0, 0, 1 FROM s)
SELECT property_id, day, sum(a) AS arrivals, sum(d) AS departures, sum(h) AS in_house
FROM ev GROUP BY ALL
"""

GUEST_STAY_HISTORY_SQL = """
WITH b AS (SELECT DISTINCT booking_id, check_in, check_out, total_price,
                  lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS guest_email
           FROM bookings WHERE NOT is_deleted AND check_out > check_in)
SELECT guest_email, count(*) AS stays, sum(date_diff('day', check_in, check_out)) AS nights,
       CAST(sum(total_price) AS DECIMAL(20,2)) AS spend, min(check_in) AS first_check_in,
       max(check_in) AS last_check_in
FROM b WHERE guest_email IS NOT NULL AND guest_email <> '' GROUP BY guest_email
"""

APPROX_DISTINCT_GUESTS_SQL = f"""
WITH {_LIVE_ON_UNITS}
SELECT property_id, year(check_in) AS year, month(check_in) AS month,
       count(DISTINCT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS distinct_guests
FROM live
WHERE check_out > check_in AND regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''
GROUP BY ALL
"""

APPROX_STAY_LENGTH_QUANTILES_SQL = f"""
WITH {_LIVE_ON_UNITS},
s AS (SELECT property_id, year(check_in) AS year, date_diff('day', check_in, check_out) AS nights
      FROM live WHERE check_out > check_in)
SELECT property_id, year, count(*) AS stays,
       CAST(quantile_disc(nights, 0.5) AS INTEGER) AS p50_nights,
       CAST(quantile_disc(nights, 0.95) AS INTEGER) AS p95_nights
FROM s GROUP BY ALL
"""

RATE_COVERAGE_BY_UNIT_MONTH_SQL = """
SELECT r.unit_id, year(r.rate_date) AS year, month(r.rate_date) AS month,
       count(DISTINCT r.rate_date) AS priced_days, CAST(day(last_day(min(r.rate_date))) AS INTEGER) AS days_in_month,
       min(r.nightly_rate) AS min_rate, avg(CAST(r.nightly_rate AS DOUBLE)) AS avg_rate,
       max(r.nightly_rate) AS max_rate
FROM rates r WHERE r.unit_id IN (SELECT unit_id FROM rental_units)
GROUP BY ALL
"""

DOUBLE_BOOKING_CONFLICTS_SQL = """
WITH s AS (SELECT DISTINCT booking_id, unit_id, check_in, check_out FROM bookings
           WHERE NOT is_deleted AND check_out > check_in)
SELECT a.unit_id, a.booking_id AS booking_a, b.booking_id AS booking_b,
       CAST(date_diff('day', greatest(a.check_in, b.check_in), least(a.check_out, b.check_out)) AS INTEGER)
           AS overlap_nights
FROM s a JOIN s b ON a.unit_id = b.unit_id AND a.booking_id < b.booking_id
WHERE a.check_in < b.check_out AND b.check_in < a.check_out
"""

VACANT_GAPS_SQL = """
WITH s AS (SELECT DISTINCT booking_id, unit_id, check_in, check_out FROM bookings
           WHERE NOT is_deleted AND check_out > check_in),
runs AS (
    -- interval union per unit: a run starts where no earlier stay reaches it
    SELECT unit_id, check_in, check_out,
           max(check_out) OVER (PARTITION BY unit_id ORDER BY check_in, check_out
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM s)
SELECT unit_id, reach AS gap_start, CAST(date_diff('day', reach, check_in) AS INTEGER) AS gap_nights
FROM runs WHERE reach < check_in
"""

PEAK_NIGHTS_TOP10_SQL = f"""
WITH {_LIVE_ON_UNITS},
n AS (SELECT DISTINCT property_id, unit_id,
             CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night
      FROM live WHERE check_out > check_in),
c AS (SELECT property_id, night, count(*) AS occupied_units FROM n GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY occupied_units DESC, night) AS rank
      FROM c)
SELECT property_id, CAST(rank AS INTEGER) AS rank, night, occupied_units FROM r WHERE rank <= 10
"""

STAY_CHAINS_SQL = f"""
WITH {_LIVE_ON_UNITS},
g AS (SELECT booking_id, property_id, check_in, check_out,
             lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS guest_email
      FROM live WHERE check_out > check_in AND regexp_replace(email, '^\\s+|\\s+$', '', 'g') <> ''),
o AS (SELECT *, max(check_out) OVER (PARTITION BY property_id, guest_email ORDER BY check_in, check_out
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM g),
v AS (SELECT *, sum(CASE WHEN reach IS NULL OR reach < check_in THEN 1 ELSE 0 END)
                 OVER (PARTITION BY property_id, guest_email ORDER BY check_in, check_out
                       ROWS UNBOUNDED PRECEDING) AS visit
      FROM o)
SELECT property_id, guest_email, min(booking_id) AS first_booking_id, min(check_in) AS visit_start,
       max(check_out) AS visit_end, count(*) AS stays
FROM v GROUP BY property_id, guest_email, visit HAVING count(*) >= 2
"""
