"""Date parsing for the landed logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_game_date(c: Column | str) -> Column:
    """Game day from ``YYYY-MM-DD``, ``YYYY-MM-DDT00:00:00`` or ``MON DD, YYYY``.

    The month name is matched without regard to case. Unparseable text gives NULL.
    """
    s = F.trim(F.col(c) if isinstance(c, str) else c)
    iso = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    named = F.try_to_date(F.initcap(F.lower(s)), "MMM d, yyyy")
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}"), iso).otherwise(named)


def season_label(start_year: Column) -> Column:
    """Season label of a start year: 2004 gives ``2004-05``, 2099 gives ``2099-00``."""
    return F.format_string("%d-%02d", start_year, F.pmod(start_year + 1, F.lit(100)))


def utc_date(moment) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)
