"""Schemas of the action log in its raw, typed and decoded forms."""

from pyspark.sql import types as T

# The 13 positional fields of one logged action, in log order.
ACTION_FIELDS = (
    "date",
    "user_id",
    "session_id",
    "page_id",
    "action_time",
    "search_keyword",
    "click_category_id",
    "click_product_id",
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
    "city_id",
)

# Positions (0-based) of the fields that must hold a 64-bit integer.
INTEGER_FIELDS = {1: "user_id", 3: "page_id", 6: "click_category_id", 7: "click_product_id", 12: "city_id"}

LIST_FIELDS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")


def _field_type(name: str) -> T.DataType:
    position = ACTION_FIELDS.index(name)
    return T.LongType() if position in INTEGER_FIELDS else T.StringType()


# Typed action table: the 13 fields plus `seq`, the position of the line in the log.
ACTIONS = T.StructType(
    [T.StructField(name, _field_type(name), True) for name in ACTION_FIELDS]
    + [T.StructField("seq", T.LongType(), True)]
)

# Delivered log lines: one row per line of one delivered file.
LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

# Parsed lines keep their origin so that every row can be traced to its line.
PARSED_ACTIONS = T.StructType(
    [T.StructField("file_name", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + [T.StructField(name, _field_type(name), True) for name in ACTION_FIELDS]
)
