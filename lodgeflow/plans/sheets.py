"""Rate-sheet jobs: import uploaded sheets, summarise them, export templates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import rate_sheets
from lodgeflow.plans.commit import write_together
from lodgeflow.session import cut_lineage
from lodgeflow.sources.rate_sheets import lines_from_table, parse_sheet_lines
from lodgeflow.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def sheet_import_from_lines(spark: SparkSession, base_dir: str, lines: DataFrame) -> rate_sheets.SheetImportResult:
    """Import sheets given as raw lines, against the stored tables under ``base_dir``."""
    rates, uploads, units, actors, log = _t(spark, base_dir, "rates", "sheet_uploads", "rental_units",
                                            "actors", "audit_log")
    headers, rows = parse_sheet_lines(lines)
    return rate_sheets.run_sheet_import(rates, headers, rows, uploads, units, actors, log,
                                        materialize=cut_lineage)


def import_rate_sheets_result(spark: SparkSession, base_dir: str) -> rate_sheets.SheetImportResult:
    return sheet_import_from_lines(spark, base_dir, lines_from_table(read_table(spark, base_dir, "sheet_lines")))


def import_rate_sheets(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Classify every stored sheet line and merge accepted rates; returns the per-line outcome.

    With ``run_dir`` the line outcomes, new rates snapshot, audit rows and
    per-file summary are written together once.
    """
    result = import_rate_sheets_result(spark, base_dir)
    if run_dir is None:
        return result.lines
    written = write_together(spark, run_dir, {"lines": result.lines, "rates": result.rates,
                                              "audit": result.audit, "summary": result.summary})
    return written["lines"]


def rate_import_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploaded sheet: rows imported, errors, the first ten messages and the rest's count."""
    return import_rate_sheets_result(spark, base_dir).summary

