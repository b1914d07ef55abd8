"""Column expressions for cleaning, keying, labelling and measuring trips.

Every function returns a native ``Column`` so Catalyst can fold, push down and
code-generate it; none of them runs Python per row.  Functions that read or
print wall-clock times expect the session time zone to be UTC
(``tripmart.session.use_utc``), as the pipeline stores all times in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for great-circle distances.
EARTH_RADIUS_METERS = 6_371_008.8

# White space in the Unicode sense: tab, no-break space and the other separators
# as well as the ASCII space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"

# Text of a delivered time: date, time of day and an optional fraction of up to
# nine digits.
TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(dividend: Column | str, divisor: int) -> Column:
    """Integer division truncating toward zero, exact on 64-bit values."""
    return F.call_function("div", _col(dividend), F.lit(divisor))


def as_text(c: Column | str) -> Column:
    """The value as text, untrimmed and with blanks kept."""
    return _col(c).cast("string")


def blank_to_null(c: Column | str) -> Column:
    """Text with surrounding white space removed; an empty result becomes NULL."""
    return F.nullif(F.btrim(as_text(c), F.lit(WHITE_SPACE)), F.lit(""))


def safe_double(c: Column | str) -> Column:
    """A coordinate as a finite double: unparseable, NaN or infinite give NULL, -0.0 gives 0.0."""
    v = _col(c).try_cast("double")
    return (
        F.when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), F.lit(None).cast("double"))
        .when(v == 0.0, F.lit(0.0))
        .otherwise(v)
    )


def nanos_to_timestamp(c: Column | str) -> Column:
    """Epoch nanoseconds to a microsecond timestamp, truncating finer digits."""
    return F.timestamp_micros(int_div(c, 1000))


def parse_time_text_to_nanos(c: Column | str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.fffffffff]`` read as UTC, in epoch nanoseconds.

    Text in any other shape, or naming an impossible date, gives NULL.
    """
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, TIME_TEXT, i)

    matched = text.rlike(TIME_TEXT)
    whole = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        part(6).cast("int").cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    fraction = F.rpad(part(7), 9, "0").cast("long")
    return F.when(matched, F.unix_seconds(whole) * F.lit(1_000_000_000) + fraction)


def timestamp_key_text(c: Column | str) -> Column:
    """A timestamp rendered for keys: epoch microseconds as decimal text."""
    return F.unix_micros(_col(c)).cast("string")


def surrogate_key(*texts: Column | str) -> Column:
    """A deterministic hash key over text values.

    Each value is length-prefixed (``v<bytes>:<text>``) and NULL is the bare
    marker ``n``, so the encoding is unambiguous: NULL differs from every value
    and no two different tuples share an encoding.  The key is the MD5 of it.
    """
    parts = [
        F.coalesce(
            F.concat(F.lit("v"), F.octet_length(_col(t)).cast("string"), F.lit(":"), _col(t)),
            F.lit("n"),
        )
        for t in texts
    ]
    return F.md5(F.concat(*parts))


def endpoint_type(rideable_type: Column | str, station_id: Column | str, kind: str) -> Column:
    """Label one end of a trip: ``station_<kind>``, ``dockless_<kind>`` or ``missing_station_unknown``.

    An electric bike without a station is dockless; any other trip without a
    station, whatever its bike type, is unknown.
    """
    bike, station = _col(rideable_type), _col(station_id)
    return (
        F.when((bike == "electric_bike") & station.isNull(), F.lit(f"dockless_{kind}"))
        .when(station.isNull(), F.lit("missing_station_unknown"))
        .otherwise(F.lit(f"station_{kind}"))
    )


def duration_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed minutes, truncated toward zero; negative when the end precedes the start."""
    return int_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), 60_000_000)


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed seconds, truncated toward zero."""
    return int_div(F.unix_micros(_col(end)) - F.unix_micros(_col(start)), 1_000_000)


def distance_meters(
    lat1: Column | str,
    lng1: Column | str,
    lat2: Column | str,
    lng2: Column | str,
    radius: float = EARTH_RADIUS_METERS,
    strict: bool = True,
) -> Column:
    """Great-circle (haversine) distance in metres; NULL if any input is NULL.

    A latitude beyond +-90 degrees is an error, as it names no point; without
    ``strict`` the formula's value is returned, so one bad row cannot stop a load.
    """
    a1, o1, a2, o2 = (_col(c) for c in (lat1, lng1, lat2, lng2))
    phi1, phi2 = F.radians(a1), F.radians(a2)
    half_dphi = (phi2 - phi1) / 2
    half_dlmb = (F.radians(o2) - F.radians(o1)) / 2
    h = F.pow(F.sin(half_dphi), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(half_dlmb), 2)
    d = F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))
    any_null = a1.isNull() | o1.isNull() | a2.isNull() | o2.isNull()
    out_of_range = (F.abs(a1) > 90) | (F.abs(a2) > 90)
    if not strict:
        return F.when(~any_null, d)
    return (
        F.when(any_null, F.lit(None).cast("double"))
        .when(out_of_range, F.raise_error(F.lit("latitude outside [-90, 90]")).cast("double"))
        .otherwise(d)
    )


def id_length(c: Column | str) -> Column:
    """Number of characters (code points), padding included."""
    return F.char_length(_col(c))


def month_key(ts: Column | str) -> Column:
    """The ``YYYYMM`` of a timestamp as an integer."""
    return F.date_format(_col(ts), "yyyyMM").cast("int")
