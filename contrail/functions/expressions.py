"""Column expressions used across the pipeline.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

EARTH_RADIUS_KM = 6371.0


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- dates


def parse_iso_date(c: ColumnOrName) -> Column:
    """Text in ``yyyy-MM-dd`` form to a date; anything else, or an impossible
    day such as ``2022-02-30``, gives NULL instead of failing the job.

    A cast takes a fraction of the time of parsing by a pattern."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), c.try_cast("date"))


def parse_flight_date(c: ColumnOrName) -> Column:
    """Flight date text to a date; see :func:`parse_iso_date`."""
    return parse_iso_date(c)


def add_days(c: ColumnOrName, n: int | Column) -> Column:
    """Shift a date by whole days."""
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(n))


def iso_weekday(c: ColumnOrName) -> Column:
    """ISO day of week: Monday is 1 and Sunday is 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def format_year_month(c: ColumnOrName) -> Column:
    """Padded ``yyyy-MM`` label of a date, such as ``2021-01``."""
    return F.date_format(_col(c), "yyyy-MM")


def year_month_label(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Unpadded ``year-month`` label, such as ``2021-1``; a NULL part is skipped."""
    return F.concat_ws("-", _col(year), _col(month))


def weekend_flag(c: ColumnOrName) -> Column:
    """True on Saturday and Sunday."""
    return iso_weekday(c).isin(6, 7)


def season(c: ColumnOrName) -> Column:
    """Season of a date's month: Dec-Feb Winter, Mar-Apr Spring, May-Jul
    Summer, otherwise Monsoon."""
    m = F.month(_col(c))
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4), F.lit("Spring"))
        .when(m.isin(5, 6, 7), F.lit("Summer"))
        .otherwise(F.lit("Monsoon"))
    )


def effective_date(as_of: _dt.date | str | None = None) -> Column:
    """The date validity columns start from: today, or a fixed date."""
    if as_of is None:
        return F.current_date()
    return F.lit(as_of).cast("date")


# ---------------------------------------------------------------- clock times


def clock_minutes_raw(c: ColumnOrName) -> Column:
    """``HHMM`` to minutes after midnight; 2400 gives 1440. Result is a long."""
    c = _col(c)
    return F.floor(c / 100) * 60 + c % 100


def clock_minutes(c: ColumnOrName) -> Column:
    """``HHMM`` to minutes after midnight, where 2400 is midnight and gives 0."""
    return clock_minutes_raw(F.when(_col(c) != 2400, _col(c)).otherwise(_col(c) - 2400).cast("int"))


# ---------------------------------------------------------------- math


def great_circle_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Great-circle distance in km by the spherical law of cosines, to 5 places.

    Identical points give exactly 0; for them the cosine is so close to 1 that
    its last digit, which differs between machines, would count as centimetres.
    It is also clamped to [-1, 1], so that rounding never gives NaN. The clamp is a ``when`` chain because ``least``/``greatest`` skip NULLs and would
    turn an unknown airport into a real distance.
    """
    same = (_col(lat1) == _col(lat2)) & (_col(lon1) == _col(lon2))
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    cos_angle = F.sin(p1) * F.sin(p2) + F.cos(p1) * F.cos(p2) * F.cos(dl)
    clamped = F.when(cos_angle > 1.0, F.lit(1.0)).when(cos_angle < -1.0, F.lit(-1.0)).otherwise(cos_angle)
    return F.when(same, F.lit(0.0)).otherwise(F.round(F.acos(clamped) * F.lit(EARTH_RADIUS_KM), 5))


def percentage(part: ColumnOrName, whole: ColumnOrName, places: int = 2) -> Column:
    """``round(part / whole * 100, places)``: divides first; NULL when the
    whole is 0 or NULL."""
    return F.round(F.try_divide(_col(part), _col(whole)) * 100, places)


# ---------------------------------------------------------------- codes and labels


def upper_code(c: ColumnOrName) -> Column:
    """Upper-cased code text, not trimmed."""
    return F.upper(_col(c))


def route_key(origin: ColumnOrName, dest: ColumnOrName) -> Column:
    """Directed ``ORIGIN-DEST`` label; a NULL side is skipped, two give ''."""
    return F.concat_ws("-", _col(origin), _col(dest))


# Cancellation codes as published with the on-time data; others give NULL.
CANCELLATION_REASONS = {
    "A": "Carrier",
    "B": "Weather",
    "C": "National_Security",
    "D": "Security_Concern",
}


def cancellation_reason(c: ColumnOrName) -> Column:
    """Cancellation code to its reason; lower case, unknown codes and NULL give NULL."""
    mapping = F.create_map(*[F.lit(x) for kv in CANCELLATION_REASONS.items() for x in kv])
    return F.try_element_at(mapping, _col(c))


# Carrier codes with the names the airline dimension uses, in list order.
AIRLINE_NAMES = {
    "F9": "Frontier Airlines",
    "YV": "Mesa Airlines",
    "AA": "American Airlines",
    "NK": "Spirit Airlines",
    "OH": "PSA Airlines",
    "YX": "Republic Airways",
    "AS": "Alaska Airlines",
    "MQ": "Envoy Air",
    "DL": "Delta Air Lines",
    "UA": "United Airlines",
    "9E": "Endeavor Air",
    "HA": "Hawaiian Airlines",
    "QX": "Horizon Air",
    "OO": "SkyWest Airlines",
    "WN": "Southwest Airlines",
    "B6": "JetBlue Airways",
    "G4": "Allegiant Air",
}
UNKNOWN_AIRLINE = "Unknown Airline"


def airline_name(c: ColumnOrName) -> Column:
    """Carrier code to airline name, case-sensitive; anything else, NULL
    included, is 'Unknown Airline'."""
    mapping = F.create_map(*[F.lit(x) for kv in AIRLINE_NAMES.items() for x in kv])
    c = _col(c)
    return F.coalesce(F.when(c.isNotNull(), F.try_element_at(mapping, c)), F.lit(UNKNOWN_AIRLINE))


# Whole minutes of arrival delay, first and last, of each bucket.
DELAY_BUCKETS = {"On Time": (0, 14), "Minor Delay": (15, 44), "Major Delay": (45, 120)}


def delay_bucket(cancelled: ColumnOrName, minutes: ColumnOrName) -> Column:
    """``Cancelled``, or the bucket of the arrival delay: ``Early`` under 0,
    ``Severe Delay`` over the last bucket. Values between buckets, such as
    14.5, and NULL give NULL."""
    delay, longest = _col(minutes), max(last for _, last in DELAY_BUCKETS.values())
    named = [F.when(delay.between(*bounds), F.lit(name)) for name, bounds in DELAY_BUCKETS.items()]
    beyond = [F.when(delay < 0, F.lit("Early")), F.when(delay > longest, F.lit("Severe Delay"))]
    return F.when(_col(cancelled) == 1, F.lit("Cancelled")).otherwise(F.coalesce(*named, *beyond))


def flight_number_extract(c: ColumnOrName, positions: Iterable[int] = (1, 4, 7)) -> Column:
    """Characters at the given 1-based positions of the flight number's text,
    where present; NULL stays NULL."""
    s = _col(c).cast("string")
    parts = [F.substring(s, p, 1) for p in positions]
    return F.when(s.isNotNull(), F.concat(*parts))


def is_true(predicate: Column) -> Column:
    """A predicate where NULL counts as false."""
    return F.coalesce(predicate, F.lit(False))


def indicator(predicate: Column) -> Column:
    """0/1 integer of a predicate, NULL counting as 0."""
    return is_true(predicate).cast("int")


def null_flag(c: ColumnOrName) -> Column:
    """1 if the value is NULL (empty text is not NULL), else 0."""
    return _col(c).isNull().cast("int")


def out_of_range_flag(c: ColumnOrName, lo: float, hi: float) -> Column:
    """0 if the value lies in [lo, hi], otherwise 1; NULL gives 1."""
    return F.when(_col(c).between(lo, hi), F.lit(0)).otherwise(F.lit(1))


def same_value_flag(a: ColumnOrName, b: ColumnOrName) -> Column:
    """1 if the two values are equal exactly; NULL gives 0."""
    return F.when(_col(a) == _col(b), F.lit(1)).otherwise(F.lit(0))
