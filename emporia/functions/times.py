"""Time text of the wide outputs: 'yyyy-MM-dd HH:mm:ss'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTPUT_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Access-log time as written between the brackets, without the zone offset:
# day/English month abbreviation/year:hour:minute:second.
LOG_TIME_PATTERN = r"^([0-9]{2})/([A-Za-z]{3})/([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# English month abbreviations, January first.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def log_time_text(request_time: Column | str) -> Column:
    """Wall-clock text of an access-log time, or '' when it does not read.

    Only the first 20 characters ('14/Mar/2026:12:07:41') are read, on a
    24-hour clock with a real calendar date; the zone offset is ignored.
    The parts are read as numbers and assembled without a time zone, so the
    result does not depend on the session zone (a session in a zone with
    daylight saving would otherwise shift times inside its clock change).
    """
    text = F.substring(F.col(request_time) if isinstance(request_time, str) else request_time, 1, 20)
    # Once the text matches the pattern, splitting at '/' and ':' yields its six parts.
    pieces = F.split(text, "[/:]")
    part = {i: F.get(pieces, i - 1) for i in range(1, 7)}
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.lower(part[2])).cast("int")
    number = {i: part[i].try_cast("int") for i in (1, 3, 4, 5, 6)}
    # A real calendar date and clock time: the zone-free constructor says so.
    real = F.try_make_timestamp_ntz(number[3], month, number[1], number[4], number[5], number[6]).isNotNull()
    readable = text.rlike(LOG_TIME_PATTERN) & (month > 0) & (number[6] <= 59)
    shown = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", number[3], month, number[1], number[4],
                            number[5], number[6])
    return F.when(readable & real, shown).otherwise(F.lit(""))


def epoch_text(epoch_ms: Column | str, tz: str = "UTC") -> Column:
    """Epoch milliseconds shown as wall-clock text in time zone ``tz``.

    Milliseconds are dropped.  No step reads ``spark.sql.session.timeZone``,
    so the text is the same in every session.
    """
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    # Outside years 1-9999 there is no timestamp; such a value gives null
    # instead of failing the job.
    seconds = F.when(ms.between(F.lit(MIN_EPOCH_MS), F.lit(MAX_EPOCH_MS)), F.floor(ms / 1000))
    # The UTC wall clock, built from the day number and the second of the day
    # without any session zone, then converted between two named zones.
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))
    second = F.pmod(seconds, F.lit(86400))
    utc = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(second / 3600),
                               F.floor(F.pmod(second, F.lit(3600)) / 60), F.pmod(second, F.lit(60)))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc).cast("string")
