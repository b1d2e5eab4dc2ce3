"""Column expressions for timestamps without a time zone (TIMESTAMP_NTZ).

Spark's usual formatting and difference functions convert to the session time zone first, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    regexp_extract,
    substring,
    substring_index,
    translate,
    try_make_timestamp_ntz,
)

FILE_TIMESTAMP_PATTERN = r"_((?!0000)[0-9]{12}[0-5][0-9])\.json\z"
# Start and length of year, month, day, hour, minute and second in yyyyMMddHHmmss.
TIMESTAMP_PARTS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))


def seconds_between(start: str, end: str) -> Column:
    """Return `end - start` in seconds with microsecond precision; negative if `end` is earlier."""
    return (col(end) - col(start)).cast("decimal(20,6)").cast("double")


def format_timestamp(timestamp: str) -> Column:
    """Format a timestamp as yyyyMMddHHmmss, truncating fractional seconds."""
    return translate(substring_index(col(timestamp).cast("string"), ".", 1), "-: ", "")


def parse_path_timestamp(path: Column | str) -> Column:
    """Parse the timestamp from a path ending in `_<timestamp>.json`; null if missing or invalid."""
    digits = regexp_extract(path, FILE_TIMESTAMP_PATTERN, 1)
    parts = [
        substring(digits, start, length).try_cast("int")
        for start, length in TIMESTAMP_PARTS
    ]
    return try_make_timestamp_ntz(*parts)
