"""Parse the names of delivered files to determine whether they belong to a drop, and its date.

The drop date is the first run of eight digits in the name, parsed as DDMMYYYY. If that is not a valid
date, the file has no drop date; later digits are not tried.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

WORKBOOK_SUFFIX = ".xlsx"
# Prefix of the lock file that a spreadsheet program creates while a workbook is open.
LOCK_PREFIX = "~$"
_DATE_PATTERN = "[0-9]{8}"


def drop_date(file_name: Column | str = "file_name") -> Column:
    """Extract the drop date from a column of file names, or null if there is none."""
    digits = F.regexp_extract(file_name, _DATE_PATTERN, 0)
    # Spark would accept the year 0000, so leave those digits unformatted to make the cast return null.
    return F.regexp_replace(digits, "(..)(..)(?!0000)(....)", "$3-$2-$1").try_cast(
        "date"
    )


def date_in_name(file_name: str) -> date | None:
    """Parse the drop date from a single name in a directory listing; the Python equivalent of ``drop_date``."""
    match = re.search(_DATE_PATTERN, file_name)
    if not match:
        return None
    digits = match.group()
    try:
        return date(int(digits[4:]), int(digits[2:4]), int(digits[:2]))
    except ValueError:
        return None
