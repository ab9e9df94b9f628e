"""Monthly period labels (``YYYY-MM-01``) as Spark expressions.

Labels are strings.  Month arithmetic uses an integer month index
(``year * 12 + month - 1``), and instants use microseconds since the
epoch, so nothing depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a final line break.
WELL_FORMED = r"^[0-9]{4}-(0[1-9]|1[0-2])-01\z"
SLASHED_FIRST_DAY = r"^[0-9]{4}/(0[1-9]|1[0-2])/01\z"
YEAR_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed(label: Column | str) -> Column:
    """True for a valid first-of-month date written ``YYYY-MM-01``; NULL stays NULL."""
    return _col(label).rlike(WELL_FORMED)


def month_index(label: Column | str) -> Column:
    """``year * 12 + month - 1`` of a well-formed label, else NULL."""
    c = _col(label)
    idx = F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int") - 1
    return F.when(is_well_formed(c), idx)


def label_of(index: Column | str) -> Column:
    """The ``YYYY-MM-01`` label of a month index."""
    i = _col(index)
    return F.format_string("%04d-%02d-01", F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"))


def month_index_of(label: str) -> int:
    """Month index of a label given as a Python string."""
    return int(label[:4]) * 12 + int(label[5:7]) - 1


def period_end_micros(label: Column | str) -> Column:
    """First instant of the month after the period, UTC, in epoch microseconds."""
    i = month_index(label) + 1
    first = F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))
    return F.unix_date(first).cast("bigint") * F.lit(MICROS_PER_DAY)


def period_start_date(label: Column | str) -> Column:
    """First day of a well-formed period as a date."""
    i = month_index(label)
    return F.make_date(F.floor(i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def repaired_label(label: Column | str) -> Column:
    """Canonical label for ``YYYY/MM/01`` and ``YYYY-MM`` forms, else NULL."""
    c = _col(label)
    return (
        F.when(c.rlike(SLASHED_FIRST_DAY), F.regexp_replace(c, "/", "-"))
        .when(c.rlike(YEAR_MONTH), F.concat(c, F.lit("-01")))
    )
