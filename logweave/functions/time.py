"""Time expressions: log wall-clock times and epoch-second days.

Log times are wall-clock values as written; the UTC offset next to them is
kept as text and never applied, so results do not depend on the session time
zone or on daylight-saving gaps.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from logweave.functions.text import col_of

# English month abbreviations, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

LOG_TIME_PATTERN = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})$"

SECONDS_PER_DAY = 86400
# Unix day numbers of 0001-01-01 and 9999-12-31.
MIN_UNIX_DAY = -719162
MAX_UNIX_DAY = 2932896


def month_number(abbrev: Column | str) -> Column:
    """1..12 for an English month abbreviation, NULL otherwise."""
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), F.initcap(col_of(abbrev)))


def wallclock(day, month_abbrev, year, hour, minute, second) -> Column:
    """TIMESTAMP_NTZ from text parts of a log time; NULL unless a real calendar time."""
    sec = col_of(second).try_cast("int")
    return F.when(
        sec < 60,
        F.try_make_timestamp_ntz(
            col_of(year).try_cast("int"), month_number(month_abbrev),
            col_of(day).try_cast("int"), col_of(hour).try_cast("int"),
            col_of(minute).try_cast("int"), sec,
        ),
    )


def log_timestamp(text: Column | str) -> Column:
    """Parse ``dd/Mon/yyyy:HH:mm:ss`` into TIMESTAMP_NTZ, ignoring any zone."""
    t = col_of(text)
    parts = [F.regexp_extract(t, LOG_TIME_PATTERN, i) for i in range(1, 7)]
    return F.when(t.rlike(LOG_TIME_PATTERN), wallclock(*parts))


def hour_of_day(ts: Column | str) -> Column:
    """Two-digit hour '00'..'23' of a wall-clock timestamp (no zone shift)."""
    return F.lpad(F.hour(col_of(ts)).cast("string"), 2, "0")


def _fixed_offset_seconds(tz: str) -> int | None:
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", tz)
    if not m:
        return None
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def epoch_day(seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of the instant ``seconds`` after the epoch, in zone ``tz``.

    Fixed offsets (``UTC``, ``+04:00``) use integer arithmetic; region names go
    through ``convert_timezone``.  Instants whose date falls outside years 1 to
    9999 give NULL.
    """
    s = col_of(seconds)
    offset = _fixed_offset_seconds(tz)
    if offset is not None:
        lo = MIN_UNIX_DAY * SECONDS_PER_DAY - offset
        hi = (MAX_UNIX_DAY + 1) * SECONDS_PER_DAY - offset
        shifted = s + F.lit(offset)
        day_num = ((shifted - F.pmod(shifted, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("int")
        return F.when((s >= F.lit(lo)) & (s < F.lit(hi)), F.date_from_unix_date(day_num))
    lo = (MIN_UNIX_DAY + 1) * SECONDS_PER_DAY
    hi = (MAX_UNIX_DAY - 1) * SECONDS_PER_DAY
    utc_wall = F.timestamp_add("SECOND", s, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.when((s >= F.lit(lo)) & (s < F.lit(hi)), F.to_date(local))


def parse_iso_day(text: Column | str) -> Column:
    """DATE from text that is exactly ``yyyy-MM-dd`` and a real date, else NULL."""
    t = col_of(text)
    pat = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
    return F.when(
        t.rlike(pat),
        F.try_make_timestamp_ntz(
            F.regexp_extract(t, pat, 1).cast("int"), F.regexp_extract(t, pat, 2).cast("int"),
            F.regexp_extract(t, pat, 3).cast("int"), F.lit(0), F.lit(0), F.lit(0),
        ).cast("date"),
    )
