"""Date parsing for free-form date and timestamp strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "2015", "2015-3-9" and leading spaces, which are treated as typos here.
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"


def parse_date(text: Column, *, strict: bool = False) -> Column:
    """Parse the leading ``yyyy-MM-dd`` of ``text`` as a date, ignoring trailing characters and time zones.

    Malformed or invalid dates return null, or fail the job if ``strict`` is set. Null input always returns null.
    """
    parsed_date = F.when(
        text.rlike(_ISO_DATE_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )
    if not strict:
        return parsed_date
    parse_error = F.raise_error(F.concat(F.lit("unreadable date: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed_date, parse_error))


def parse_month(text: Column) -> Column:
    """Return the ``yyyy-MM`` prefix of ``text``, or null if it does not start with a valid date."""
    return F.when(parse_date(text).isNotNull(), F.substring(text, 1, 7))
