"""Registration and ledger dates written as ISO or day-first text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def parse_date(text: Column) -> Column:
    """``yyyy-MM-dd`` or else ``dd/MM/yyyy``, exact digit counts, real dates only.

    ``n/d``, empty text, ``5/3/2023`` and impossible dates such as
    ``31/02/2023`` give null instead of failing the job.  The shape is checked
    with a regular expression, day-first text is rearranged to ISO, and
    Spark's own string-to-date cast (much cheaper than a pattern formatter)
    rejects dates that do not exist.
    """
    iso = F.when(text.rlike(_ISO), text)
    day_first = F.when(
        text.rlike(_DAY_FIRST),
        F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2)),
    )
    return F.coalesce(iso, day_first).try_cast("date")
