"""lodgeflow: Spark DataFrame jobs for short-stay lodging data.

Bookings are stays over half-open nights ``[check_in, check_out)`` on rentable
units; units carry a sparse nightly rate per date; every booking or rate change
may leave an audit row.  The package prices stays, spreads bookings and revenue
over nights and months, builds availability calendars, cleans uploaded rate
sheets, and applies batches of booking and rate changes with an audit trail.

Layout:

* ``sources``   -- reading the stored tables and raw rate-sheet text.
* ``functions`` -- reusable column expressions (text clean-up, date and money
  parsing, role checks, audit JSON).
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- whole jobs of ``(spark, base_dir)`` that read the tables at
  ``base_dir`` and return (or write) their result.
* ``streaming`` -- Structured Streaming versions of the change and report jobs.
"""

__version__ = "0.1.0"
