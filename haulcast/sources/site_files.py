"""Taking over the files that sites already keep: workbooks of their daily log and files of their entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.operators.timeline import build_timeline, check_submissions, clean_daily_log, upsert_entries
from haulcast.sources.entry_files import read_entry_files
from haulcast.sources.workbooks import read_workbooks


def import_site_files(
    spark: SparkSession,
    folder: str,
    headers: dict[str, str] | None = None,
    fields: dict[str, str] | None = None,
    corrected: bool = False,
) -> DataFrame:
    """The timeline of all sites whose ``<site_id>.xlsx`` and ``<site_id>.json`` files lie in ``folder``.

    ``headers`` maps the workbooks' own headers to the log's columns, ``fields`` the entry files' own
    names to the entries' columns; the order of headers and those not mapped don't matter.  A site may
    have one file only.  A workbook without a mapped header fails the job with the names of both.

    Rows merge as in :func:`build_timeline`.  Of several entries for a day the last in its file counts.
    Entries that break the form's limits and those without a day, which only the time of submission
    could tell, are left out.
    """
    stored = read_entry_files(spark, folder, fields).where("day is not null")
    submitted = stored.withColumnRenamed("pos", "seq").withColumn("submitted_at", F.lit(None).cast("timestamp_ntz"))
    current = upsert_entries(check_submissions(submitted))
    return build_timeline(clean_daily_log(read_workbooks(spark, folder, headers)), current, corrected)
