"""Date expressions: typed day text, calendar features, labels and target days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A day as typed on the form: yyyy-MM-dd, optionally followed by one space or
# 'T' and a time of day that is ignored.  Surrounding white space is trimmed first.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$"


def trim_space(col: Column) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def day_from_text(text: Column) -> Column:
    """The date written in ``text``, or NULL when it is not a real yyyy-MM-dd date."""
    t = trim_space(text)
    return F.when(t.rlike(DAY_TEXT_PATTERN), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def effective_day(text: Column, submitted_at: Column) -> Column:
    """Operating day of a submission: its typed day, or the day after submission when none was typed."""
    return F.when(text.isNull(), F.date_add(F.to_date(submitted_at), 1)).otherwise(day_from_text(text))


def target_day(as_of: dt.datetime | dt.date) -> dt.date:
    """The calendar day after ``as_of``'s date, working day or not."""
    d = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return d + dt.timedelta(days=1)


def first_recent_day(as_of: dt.datetime, days: int = 30) -> dt.date:
    """Earliest day whose midnight is at or after ``as_of - days``.

    With ``as_of`` at 12:00 the date exactly ``days`` back is out; at 00:00 it is in.
    """
    cut = as_of - dt.timedelta(days=days)
    first = cut.date()
    if cut.time() != dt.time(0, 0):
        first += dt.timedelta(days=1)
    return first


def month(col: Column) -> Column:
    return F.month(col).cast("int")


def iso_week(col: Column) -> Column:
    """ISO-8601 week: weeks start on Monday and week 1 holds the year's first Thursday."""
    return F.weekofyear(col).cast("int")


def weekday(col: Column) -> Column:
    """0 for Monday up to 6 for Sunday."""
    return F.weekday(col).cast("int")


# Label formats: short day, day with weekday, and a timestamp cut to minutes.
DAY_LABEL_FORMAT = "dd MMM yyyy"
LONG_DAY_LABEL_FORMAT = "EEEE, dd MMM yyyy"


def date_label(col: Column, style: str = "day") -> Column:
    """'05 Mar 2026' (``day``), 'Thursday, 05 Mar 2026' (``long``) or '2026-03-05T14:07' (``minute``)."""
    if style == "minute":
        # As text a timestamp without zone keeps its clock time whatever the session's zone is.
        return F.translate(F.substring(col.cast("string"), 1, 16), " ", "T")
    return F.date_format(col, {"day": DAY_LABEL_FORMAT, "long": LONG_DAY_LABEL_FORMAT}[style])
