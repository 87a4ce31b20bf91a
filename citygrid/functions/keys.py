"""The comma-joined time-and-place key of the legacy feature exports.

Layout: ``year,month,day,hour,time_res,zip,space_res`` where ``-1`` means unknown or not
applicable, ``time_res`` is 0 year, 2 day, 3 hour and ``space_res`` is 0 whole city, 1 zip. The
legacy hourly export has an eighth field (``YYYY,MM,DD,HH,3,-1,-1,1``). Inside citygrid keys are
typed columns; these expressions only translate at the export boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citygrid.functions.text import col_of

TIME_RES = {"year": 0, "day": 2, "hour": 3}
SPACE_RES = {"city": 0, "zip": 1}


def _or_unknown(c: Column) -> Column:
    return F.coalesce(c, F.lit("-1"))


def day_parts(day: str | Column) -> list[Column]:
    """``yyyy``, ``MM``, ``dd`` of a date, each ``-1`` when the date is NULL."""
    d = col_of(day)
    return [_or_unknown(F.date_format(d, "yyyy")),
            _or_unknown(F.date_format(d, "MM")),
            _or_unknown(F.date_format(d, "dd"))]


def day_zip_key(day: str | Column, zip_code: str | Column) -> Column:
    """Seven-field key of a day x zip row: ``YYYY,MM,DD,-1,2,<zip or -1>,1``."""
    return F.concat_ws(",", *day_parts(day), F.lit("-1"), F.lit(str(TIME_RES["day"])),
                       _or_unknown(col_of(zip_code)), F.lit(str(SPACE_RES["zip"])))


def day_city_key(day: str | Column) -> Column:
    """Seven-field key of a whole-city day: ``YYYY,MM,DD,-1,2,-1,0``."""
    return F.concat_ws(",", *day_parts(day), F.lit("-1"), F.lit(str(TIME_RES["day"])),
                       F.lit("-1"), F.lit(str(SPACE_RES["city"])))


def hour_city_key(day: str | Column, hour: str | Column) -> Column:
    """Seven-field key of a whole-city hour: ``YYYY,MM,DD,HH,3,-1,0``."""
    hh = _or_unknown(F.lpad(col_of(hour).cast("string"), 2, "0"))
    return F.concat_ws(",", *day_parts(day), hh, F.lit(str(TIME_RES["hour"])),
                       F.lit("-1"), F.lit(str(SPACE_RES["city"])))


def legacy_hour_key(day: str | Column, hour: str | Column) -> Column:
    """Eight-field hourly key of the legacy taxi export: ``YYYY,MM,DD,HH,3,-1,-1,1``."""
    hh = _or_unknown(F.lpad(col_of(hour).cast("string"), 2, "0"))
    return F.concat_ws(",", *day_parts(day), hh, F.lit(str(TIME_RES["hour"])),
                       F.lit("-1"), F.lit("-1"), F.lit("1"))


def year_zip_key(year_label: str | Column, zip_code: str | Column) -> Column:
    """Seven-field key of a roll year x zip row: ``<label>,-1,-1,-1,0,<zip or -1>,1``."""
    return F.concat_ws(",", _or_unknown(col_of(year_label)), F.lit("-1,-1,-1"), F.lit(str(TIME_RES["year"])),
                       _or_unknown(col_of(zip_code)), F.lit(str(SPACE_RES["zip"])))


def key_day(key: str | Column) -> Column:
    """Day of a key: its first ten characters read as ``yyyy,MM,dd``; NULL when unreadable."""
    return F.try_to_date(F.substring(col_of(key), 1, 10), "yyyy,MM,dd")


def key_hour(key: str | Column) -> Column:
    """Hour of a key: its fourth field as an integer; NULL when it is ``-1`` or not a number."""
    h = F.split_part(col_of(key), F.lit(","), F.lit(4)).try_cast("int")
    return F.when(h != F.lit(-1), h)


def key_zip(key: str | Column) -> Column:
    """Zip of a key: its sixth field; NULL when it is ``-1`` or absent."""
    z = F.split_part(col_of(key), F.lit(","), F.lit(6))
    return F.when((z != F.lit("-1")) & (z != F.lit("")), z)
