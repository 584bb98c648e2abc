"""Day-first timestamp grammar, whole-second arithmetic and truncated decimal hours.

A shift's start (or stop) is its date text, one space, and its time text. It parses only
when the whole text is ``d.MM.yyyy`` followed by one or more spaces and ``H:mm:ss`` with an
optional ``.`` or ``,`` fraction, and names a real calendar instant in years 1 to 9999.
The regular expression bounds every field so that the calendar constructor never rolls an
out-of-range value (second 60, hour 24) into the next unit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of one instant: day, month, year, spaces, hour, minute, second, optional fraction.
INSTANT_PATTERN = r"^([0-9]{1,2})\.([0-9]{2})\.([0-9]{4}) +([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])(?:[.,]([0-9]+))?\z"

# Other layouts and the usual one for each: ISO dates, one-digit months, times without seconds.
OTHER_LAYOUTS = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ", "$3.$2.$1 "),
    (r"^([0-9]{1,2})\.([0-9])\.", "$1.0$2."),
    (r"^([^ ]+ +[0-9]{1,2}:[0-9]{2})\z", "$1:00"),
)

SECONDS_PER_HOUR = 3600
OVERTIME_THRESHOLD_SECONDS = 8 * 3600
MICROS_PER_UNIT = 1_000_000


def parse_instant(date_text: Column | str, time_text: Column | str) -> Column:
    """Parse ``date + ' ' + time`` into a struct describing the instant, or null.

    Fields: ``ts`` (TIMESTAMP_NTZ, fraction cut to microseconds), ``sec`` (whole seconds
    since 1970-01-01, fraction dropped), ``us`` (microseconds since 1970-01-01) and
    ``sub`` (fraction digits beyond the sixth, trailing zeros removed, so that two
    instants with equal ``us`` still compare exactly as text).

    Once the text matches the grammar, splitting on its separators yields day, month,
    year, hour, minute, second and the optional fraction. The calendar check (day within
    the month's length) and the instant are then plain integer arithmetic on the day
    number, so no string-to-decimal conversion or exception-driven constructor runs per row.
    """
    return _parse(_instant_text(date_text, time_text))


def parse_misformatted_instant(date_text: Column | str, time_text: Column | str) -> Column:
    """As :func:`parse_instant`, but with further layouts that can mean one instant only.

    The month may have one digit, the date may be written ``yyyy-MM-dd``, and the time may end
    after the minutes. Slashes, two-digit years and AM or PM stay invalid.
    """
    text = _instant_text(date_text, time_text)
    for layout, usual in OTHER_LAYOUTS:
        text = F.regexp_replace(text, layout, usual)
    return _parse(text)


def _instant_text(date_text: Column | str, time_text: Column | str) -> Column:
    d = F.col(date_text) if isinstance(date_text, str) else date_text
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    return F.concat(d, F.lit(" "), t)


def _parse(text: Column) -> Column:
    parts = F.split(F.when(text.rlike(INSTANT_PATTERN), text), "[.:, ]+")
    day, month, year, hour, minute, second = (F.get(parts, i).try_cast("int") for i in range(6))
    fraction = F.coalesce(F.get(parts, 6), F.lit(""))
    month_ok = month.between(1, 12) & year.between(1, 9999)
    first_of_month = F.make_date(F.when(month_ok, year), F.when(month_ok, month), F.lit(1))
    valid = month_ok & (day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month))) & (hour <= 23)
    day_number = (F.unix_date(first_of_month) + day - 1).cast("long")
    sec = day_number * 86400 + hour * 3600 + minute * 60 + second
    us = sec * MICROS_PER_UNIT + F.rpad(F.substring(fraction, 1, 6), 6, "0").try_cast("long")
    sub = F.when(F.length(fraction) > 6, F.regexp_replace(F.substring(fraction, 7, 1 << 20), "0+$", "")).otherwise(
        F.lit("")
    )
    ts = F.timestamp_add("MICROSECOND", us, F.lit(_EPOCH).cast("timestamp_ntz"))
    parsed = F.struct(ts.alias("ts"), sec.alias("sec"), us.alias("us"), sub.alias("sub"))
    return F.when(F.coalesce(valid, F.lit(False)), parsed)


_EPOCH = "1970-01-01 00:00:00"


def time_of_day(ts: Column | str) -> Column:
    """Zero-padded ``HH:mm:ss`` of an instant, fraction dropped; no time zone applies."""
    c = F.col(ts) if isinstance(ts, str) else ts
    parts = [F.lpad(part(c).cast("string"), 2, "0") for part in (F.hour, F.minute, F.second)]
    return F.concat(parts[0], F.lit(":"), parts[1], F.lit(":"), parts[2])


def starts_after(start: Column, stop: Column) -> Column:
    """True when the start instant is strictly later than the stop instant.

    An unparsed side counts as 0001-01-01 00:00:00 (the parser's zero instant), so a good
    start with an unparsed stop is "after" while an unparsed start never is.
    """
    zero_us = F.lit(-62135596800 * MICROS_PER_UNIT)
    s_us, e_us = F.coalesce(start["us"], zero_us), F.coalesce(stop["us"], zero_us)
    s_sub, e_sub = F.coalesce(start["sub"], F.lit("")), F.coalesce(stop["sub"], F.lit(""))
    return (s_us > e_us) | ((s_us == e_us) & (s_sub > e_sub))


def micro_hours(seconds: Column) -> Column:
    """Seconds to hours in integer millionths, truncated toward zero.

    Whole hours and the rest are divided apart, in integers, so that sums over very many
    shifts neither lose a digit nor overflow.
    """
    total, hour = seconds.cast("long"), F.lit(SECONDS_PER_HOUR).cast("long")
    rest = F.call_function("div", total % hour * MICROS_PER_UNIT, hour)
    return F.call_function("div", total, hour) * MICROS_PER_UNIT + rest


def overtime_micro_hours(seconds: Column) -> Column:
    """One shift's overtime in millionths of an hour: truncated hours minus 8 beyond 8 h."""
    return F.when(
        seconds > OVERTIME_THRESHOLD_SECONDS, micro_hours(seconds) - 8 * MICROS_PER_UNIT
    ).otherwise(F.lit(0).cast("long"))


def as_hours_decimal(micro: Column) -> Column:
    """Millionths of an hour to DECIMAL(38,6), exactly."""
    return (micro.cast("decimal(38,0)") / F.lit(MICROS_PER_UNIT)).cast("decimal(38,6)")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a TIMESTAMP_NTZ, fraction dropped, zone-free."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.unix_date(c.cast("date")).cast("long")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, zone-free."""
    c = F.col(ts) if isinstance(ts, str) else ts
    fraction = (F.extract(F.lit("SECOND"), c) * MICROS_PER_UNIT).cast("long") % MICROS_PER_UNIT
    return epoch_seconds(c) * MICROS_PER_UNIT + fraction


def from_epoch_micros(micros: Column) -> Column:
    """The TIMESTAMP_NTZ so many microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH).cast("timestamp_ntz"))
