"""Column expressions: time conversions, ids and record rules."""

from .records import (
    AUTHOR_ID_PREFIX,
    DELETED_AUTHOR,
    author_id,
    char_length,
    dump_kind,
    dump_month,
    is_kept_author,
)
from .time import (
    TEXT_TIME_FORMAT,
    add_months_to_key,
    epoch_to_time,
    hour_of_day,
    hour_start,
    month_index,
    month_key,
    months_between_keys,
    parse_time,
    utc_date,
    weekday,
)

__all__ = [
    "AUTHOR_ID_PREFIX",
    "DELETED_AUTHOR",
    "TEXT_TIME_FORMAT",
    "add_months_to_key",
    "author_id",
    "char_length",
    "dump_kind",
    "dump_month",
    "epoch_to_time",
    "hour_of_day",
    "hour_start",
    "is_kept_author",
    "month_index",
    "month_key",
    "months_between_keys",
    "parse_time",
    "utc_date",
    "weekday",
]
