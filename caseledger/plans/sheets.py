"""The whole report straight from the sheets that programs export.

Each exported log file gets a report of its own, for the month in which it was
exported, with the roster that was current then.  A report depends on its two
files only, so the operators see the log file's id in place of a program's.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseledger.operators.enrich import enrich_log
from caseledger.operators.periods import ReportMonths
from caseledger.plans.report import materialize, read_section, remove_own_folder, report_sections, write_sections
from caseledger.session import scratch_dir
from caseledger.sources.csv_files import MISSING
from caseledger.sources.exports import load_log_exports, load_roster_exports

RESULT = "export_id bigint, program_id bigint, report_month date, resident string, cohort string, dropped_out boolean, ytd_n bigint, month_n bigint"


def _present(name: str) -> Column:
    """A sheet field, null where it holds a spreadsheet's text for a missing value."""
    return F.when(~F.col(name).isin(*MISSING), F.col(name)).alias(name)


def pair_sheets(exports: DataFrame) -> DataFrame:
    """Every log file with its report month and the program's latest roster exported no later.

    ``roster_id`` is null where the program had no roster yet.  One pass over
    the files in order of export finds it, without pairing all files.
    """
    is_log = F.col("kind") == F.lit("log")
    so_far = Window.partitionBy("program_id").orderBy("exported_at", is_log, "export_id")
    files = exports.where(F.col("kind").isin("log", "roster")).select(
        "export_id", "program_id", "exported_at", is_log.alias("is_log"),
        F.trunc("exported_at", "month").alias("report_month"),
        F.last(F.when(~is_log, F.col("export_id")), ignorenulls=True).over(so_far).alias("roster_id"),
    )
    return files.where("is_log").drop("is_log")


def report_from_sheets(exports: DataFrame, out_dir: str) -> DataFrame:
    """Write every report section of every log file; returns its residents' counts.

    Sections carry ``export_id`` and are partitioned by report month, like the
    monthly report's.  ``resident_totals`` holds the returned rows, and
    ``rejected_lines`` the lines that lack or exceed the form's fields.
    """
    spark = exports.sparkSession
    scratch = scratch_dir(spark, "sheets")
    try:
        files = materialize(pair_sheets(exports), os.path.join(scratch, "files"))
        found = [r["report_month"] for r in files.select("report_month").distinct().collect()]  # calendar months
        if not found:
            return spark.createDataFrame([], RESULT)
        months = ReportMonths(found)

        lines = load_log_exports(exports).drop("program_id").join(files, "export_id")
        lines = materialize(lines, os.path.join(scratch, "lines"))
        log = lines.where("valid").select(
            F.col("line_no").cast("bigint").alias("response_id"),
            F.col("export_id").alias("program_id"),
            F.col("exported_at").alias("first_submitted_at"),  # equal in a file, so lines keep their order
            "event_date", _present("resident"), _present("specialty"), _present("level"),
        )
        roster = load_roster_exports(exports).select(
            F.col("export_id").alias("roster_id"), _present("name"), _present("dropout_raw"),
            F.date_format("entry_date", "dd/MM/yyyy").alias("entry_raw"),
        )
        roster = roster.join(files.select("roster_id", F.col("export_id").alias("program_id")), "roster_id")
        grid = files.select("report_month", F.col("export_id").alias("program_id"))
        e = materialize(enrich_log(log, roster, months, pairs=grid), os.path.join(scratch, "enriched"))

        totals = e.where(F.col("resident").isNotNull()).groupBy("report_month", "program_id", "resident", "cohort", "dropped_out")
        sections = report_sections(e, grid) | {
            "resident_totals": totals.agg(F.count(F.lit(1)).alias("ytd_n"), F.count_if("in_month").alias("month_n")),
        }
        owners = files.select("export_id", "program_id")
        sections = {name: df.withColumnRenamed("program_id", "export_id").join(owners, "export_id") for name, df in sections.items()}
        sections["rejected_lines"] = lines.where(~F.col("valid")).select("report_month", "program_id", "export_id", "line_no")
        write_sections(sections, out_dir, months)
    finally:
        remove_own_folder(spark, scratch)
    stored = read_section(spark, out_dir, "resident_totals").where(F.col("report_month").isin(*months.months))
    return stored.select("export_id", "program_id", "report_month", "resident", "cohort", "dropped_out", "ytd_n", "month_n")
