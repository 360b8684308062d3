"""Declared schemas of the raw lake tables and of the published tables.

Every reader in the package passes one of these instead of inferring, so a
job reads each input once and a changed upstream type fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(38,18)": T.DecimalType(38, 18),
}


def _struct(spec: str) -> T.StructType:
    """A StructType from ``"name type, name type, ..."`` (types as in _TYPES)."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Review domain -------------------------------------------------------------

REVIEWERS = _struct(
    "user_id string, name string, review_count bigint, yelping_since string, "
    "useful bigint, funny bigint, cool bigint, fans bigint, elite string, "
    "average_stars double"
)

BUSINESSES = _struct(
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, "
    "review_count bigint, is_open bigint, categories string, landing_file string, "
    "line_no bigint, dt_current_timestamp bigint"
)

REVIEWS = _struct(
    "review_id string, user_id string, business_id string, stars bigint, "
    "useful bigint, funny bigint, cool bigint, text string, date string, "
    "landing_file string, dt_current_timestamp bigint"
)

# Landing feeds -------------------------------------------------------------

MEMBERS = _struct(
    "user_id bigint, uid string, first_name string, last_name string, "
    "username string, email string, gender string, date_of_birth string, "
    "city string, country string, dt_current_timestamp bigint, landing_file string"
)

MOVIES = _struct(
    "id bigint, title string, original_title string, release_date string, "
    "vote_count bigint, user_id bigint, dt_current_timestamp bigint, landing_file string"
)

KEYWORDS = _struct(
    "id bigint, keywords string, user_id bigint, dt_current_timestamp bigint, "
    "landing_file string"
)

RATINGS = _struct(
    "user_id bigint, movieid bigint, rating double, timestamp bigint, "
    "dt_current_timestamp bigint, landing_file string"
)

DESSERTS = _struct(
    "id bigint, uid string, variety string, topping string, flavor string, "
    "user_id bigint, dt_current_timestamp bigint, landing_file string"
)

SUBSCRIPTIONS = _struct(
    "id bigint, uid string, plan string, status string, payment_method string, "
    "subscription_term string, payment_term string, user_id bigint, "
    "dt_current_timestamp bigint, landing_file string"
)

ACTIVITY = _struct(
    "user_id bigint, kind string, item_id bigint, item_name string, rating double, "
    "quantity bigint, price double, dt_current_timestamp bigint, landing_file string"
)

RAW_TABLES: dict[str, T.StructType] = {
    "reviewers": REVIEWERS,
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "members": MEMBERS,
    "movies": MOVIES,
    "keywords": KEYWORDS,
    "ratings": RATINGS,
    "desserts": DESSERTS,
    "subscriptions": SUBSCRIPTIONS,
    "activity": ACTIVITY,
}

# Columns that identify a row completely: rows equal in them are exact
# copies (a file read or landed twice). Grouping by these instead of by the
# whole row keeps long text out of the shuffle.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "reviewers": ("user_id",),
    "businesses": ("business_id", "dt_current_timestamp"),
    "reviews": ("review_id", "dt_current_timestamp"),
    "desserts": ("uid",),
    "subscriptions": ("id",),
}

# Published tables ----------------------------------------------------------

DIM_USERS = _struct(
    "user_id string, name string, review_count bigint, useful bigint, fans bigint, "
    "average_stars double, importance string, yelping_since timestamp_ntz"
)

DIM_BUSINESS = _struct(
    "business_id string, name string, city string, state string, category string, "
    "subcategories string, review_count bigint, stars double"
)

FACT_REVIEWS = _struct(
    "business_id string, user_id string, review_id string, cool bigint, funny bigint, "
    "useful bigint, stars bigint, date date"
)

GOLD_REVIEWS = _struct(
    "review_id string, business_id string, user_id string, review_stars bigint, "
    "review_useful bigint, store_name string, store_city string, store_state string, "
    "store_category string, store_review_count bigint, store_stars double, "
    "user_name string, user_average_stars double, user_importance string"
)

ENRICHED_REVIEWS = _struct(
    "user_id string, user string, user_avg_stars double, user_useful bigint, "
    "user_review_count bigint, yelping_since string, business_id string, "
    "business string, city string, state string, business_stars double, "
    "business_review_count bigint, review_useful bigint, review_stars bigint, "
    "date string"
)

SERVING_BUSINESS = _struct(
    "id bigint, business_id string, name string, city string, state string, "
    "stars decimal(38,18), review_count int"
)

# Declared string widths of the star schema (characters). A longer value
# makes the load fail, as the warehouse insert would.
DIM_USERS_WIDTH = 100
DIM_BUSINESS_WIDTH = 1000
FACT_REVIEWS_WIDTH = 100
