"""Reference SQL (DuckDB dialect) for the monthly reports.

These state the same results by a different route -- one row per night,
integer arithmetic on cents scaled by 10^20 -- and serve as test oracles
over tables registered under their stored names.
"""

# Live stays once each, then one row per night with the price in cents.
LIVE_NIGHTS_CTE = """
live AS (
    SELECT DISTINCT booking_id, unit_id, check_in, check_out, total_price
    FROM bookings
    WHERE NOT is_deleted AND check_out > check_in
),
nights AS (
    SELECT booking_id, unit_id,
           CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night_date,
           CAST(round(coalesce(total_price, 0) * 100) AS HUGEINT) AS price_cents,
           CAST(date_diff('day', check_in, check_out) AS HUGEINT) AS n
    FROM live
),
unit_months AS (
    SELECT unit_id, year(night_date) AS year, month(night_date) AS month,
           count(*) AS nights_booked,
           CAST(day(last_day(min(night_date))) AS INTEGER) AS days_in_month,
           sum((price_cents * CAST('100000000000000000000' AS HUGEINT)) // n) AS scaled
    FROM nights
    GROUP BY ALL
),
unit_month_cents AS (
    -- per-night floors leave a residue of at most one unit per night; settle it
    -- at 10^-10 cent before rounding half up to whole cents
    SELECT *, ((scaled + 5000000000) // 10000000000 + 5000000000) // 10000000000 AS cents
    FROM unit_months
)
"""

NIGHT_SHARES_SQL = """
WITH live AS (
    SELECT DISTINCT booking_id, unit_id, check_in, check_out, total_price
    FROM bookings WHERE NOT is_deleted AND check_out > check_in
)
SELECT booking_id, unit_id,
       CAST(unnest(generate_series(check_in, check_out - 1, INTERVAL 1 DAY)) AS DATE) AS night_date,
       CAST(coalesce(total_price, 0) AS DOUBLE) / date_diff('day', check_in, check_out) AS prorated_revenue
FROM live
"""

UNIT_MONTH_REPORT_TABLE_SQL = f"""
WITH {LIVE_NIGHTS_CTE}
SELECT u.property_id, m.unit_id, m.year, m.month, m.nights_booked, m.days_in_month,
       m.nights_booked / m.days_in_month * 100 AS occupancy_pct,
       CAST(m.scaled AS DOUBLE) / 1e22 AS revenue
FROM unit_months m JOIN rental_units u USING (unit_id)
"""

MONTHLY_OCCUPANCY_SQL = f"""
WITH {LIVE_NIGHTS_CTE}
SELECT m.unit_id, u.unit_label, m.year, m.month, m.nights_booked, m.days_in_month,
       CAST(round(CAST(m.nights_booked AS DECIMAL(20,0)) * 1000 / m.days_in_month) / 10
            AS DECIMAL(10,1)) AS occupancy_pct
FROM unit_months m JOIN rental_units u USING (unit_id)
"""

MONTHLY_REVENUE_SQL = f"""
WITH {LIVE_NIGHTS_CTE}
SELECT m.unit_id, u.unit_label, m.year, m.month,
       CAST(m.cents AS DECIMAL(20,0)) / 100 AS revenue
FROM unit_month_cents m JOIN rental_units u USING (unit_id)
"""

OCCUPANCY_BY_UNIT_MONTH_SQL = f"""
SELECT property_id, unit_id, year, month, nights_booked, days_in_month, occupancy_pct
FROM ({UNIT_MONTH_REPORT_TABLE_SQL})
"""

REVENUE_BY_UNIT_MONTH_SQL = f"""
SELECT property_id, unit_id, year, month, revenue FROM ({UNIT_MONTH_REPORT_TABLE_SQL})
"""

# Both measures for 2025 and 2026 (the years of an as-of date in 2025), every property.
TWO_YEAR_REPORT_SQL = f"""
WITH {LIVE_NIGHTS_CTE}
SELECT m.unit_id, u.unit_label, m.year, m.month, m.nights_booked, m.days_in_month,
       CAST(round(CAST(m.nights_booked AS DECIMAL(20,0)) * 1000 / m.days_in_month) / 10
            AS DECIMAL(10,1)) AS occupancy_pct,
       CAST(m.cents AS DECIMAL(20,0)) / 100 AS revenue
FROM unit_month_cents m JOIN rental_units u USING (unit_id)
WHERE m.year IN (2025, 2026)
"""

_PROPERTY_MONTHS = f"""
WITH {LIVE_NIGHTS_CTE},
per_property AS (
    SELECT u.property_id, m.year, m.month, m.days_in_month, sum(m.nights_booked) AS nights_booked,
           sum(m.scaled) AS scaled
    FROM unit_months m JOIN rental_units u USING (unit_id)
    GROUP BY ALL
),
unit_counts AS (SELECT property_id, count(*) AS unit_count FROM rental_units GROUP BY property_id)
"""

PROPERTY_OCCUPANCY_SQL = _PROPERTY_MONTHS + """
SELECT p.property_id, p.year, p.month, p.nights_booked, c.unit_count,
       c.unit_count * p.days_in_month AS available_nights,
       p.nights_booked / (c.unit_count * p.days_in_month) * 100 AS occupancy_pct
FROM per_property p JOIN unit_counts c USING (property_id)
"""

PROPERTY_REVENUE_SQL = _PROPERTY_MONTHS + """
, shares AS (
    SELECT p.*, p.scaled // CAST(c.unit_count * p.days_in_month AS HUGEINT) AS per_night
    FROM per_property p JOIN unit_counts c USING (property_id)
)
SELECT property_id, year, month,
       CAST(((scaled + 5000000000) // 10000000000 + 5000000000) // 10000000000 AS DECIMAL(20,0)) / 100 AS revenue,
       CAST(((per_night + 5000000000) // 10000000000 + 5000000000) // 10000000000 AS DECIMAL(20,0)) / 100
           AS revenue_per_available_night
FROM shares
"""
