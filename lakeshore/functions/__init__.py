"""Column expressions built from Spark's own functions (no Python UDFs)."""

from lakeshore.functions.dates import date_from_text, is_valid_datetime_text, timestamp_from_text
from lakeshore.functions.epochs import epoch_millis_to_timestamp, epoch_seconds_to_timestamp, hour_start_from_millis
from lakeshore.functions.keywords import KEYWORD_ENTRY, keyword_entries
from lakeshore.functions.ratings import VALID_RATINGS, is_valid_rating
from lakeshore.functions.text import first_category, split_words, subcategories, trim_spaces, trim_whitespace

__all__ = [
    "KEYWORD_ENTRY",
    "VALID_RATINGS",
    "date_from_text",
    "epoch_millis_to_timestamp",
    "epoch_seconds_to_timestamp",
    "first_category",
    "hour_start_from_millis",
    "is_valid_datetime_text",
    "is_valid_rating",
    "keyword_entries",
    "split_words",
    "subcategories",
    "timestamp_from_text",
    "trim_spaces",
    "trim_whitespace",
]
