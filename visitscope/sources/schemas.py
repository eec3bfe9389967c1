"""Declared schemas of the input tables.

Every column is nullable: the loaders enforce types, and the reports handle
NULLs the way SQL does.  Column order is the storage order of each table.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_TS = T.TimestampType()
_NTZ = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VISITS = _schema(
    ("user_id", _L), ("brand", _S), ("visit_date", _D), ("visit_week", _D),
    ("visit_month", _D), ("platform", _S), ("app_id", _I), ("sdk_version", _S),
)

BRANDS = _schema(
    ("brand", _S), ("vertical", _S), ("market", _S), ("flavor", _S), ("date_added", _D),
    ("foot_traffic_industry_rank", _I), ("transaction_industry_rank", _I),
)

TOP_LIST = _schema(("brand", _S), ("listed_on", _D))

USER_DAYS = _schema(("user_id", _L), ("visit_month", _D), ("days_data", _L))

RAW_VISITS = _schema(
    ("visit_id", _L), ("user_id", _L), ("arrival_local", _NTZ), ("departure_local", _NTZ),
    ("brand", _S), ("platform", _S), ("sdk_version", _S), ("received_utc", _TS),
)

FILTERED_VISITS = T.StructType(RAW_VISITS.fields + [T.StructField("filtered_rule", _S, True)])

DEVICES = _schema(
    ("user_id", _L), ("device_model", _S), ("os_version", _S), ("platform", _S),
    ("first_seen_utc", _TS),
)

SURVEYS = _schema(
    ("survey_id", _L), ("user_id", _L), ("app_id", _I), ("survey_month", _D), ("loi", _I),
    ("offered_timestamp_utc", _TS), ("viewed_timestamp_utc", _TS),
    ("completed_timestamp_utc", _TS), ("terminated_timestamp_utc", _TS), ("expiry_date", _D),
)

RESPONSES = _schema(
    ("survey_id", _L), ("user_id", _L), ("survey_month", _D), ("question", _S),
    ("answer_id", _S), ("survey_platform", _S), ("answered_timestamp_utc", _TS),
)

SURVEY_APPS = _schema(
    ("app_id", _I), ("app_name", _S), ("platform", _S), ("app_publisher", _S), ("added_on", _D),
)

PUBLISHER_COSTS = _schema(
    ("app_publisher", _S), ("loi_min", _I), ("loi_max", _I), ("complete_cost", _MONEY),
    ("terminate_cost", _MONEY), ("count_terminate_as_complete", T.BooleanType()),
    ("survey_date_til", _D),
)

TABLES: dict[str, T.StructType] = {
    "visits": VISITS,
    "brands": BRANDS,
    "top_list": TOP_LIST,
    "user_days": USER_DAYS,
    "raw_visits": RAW_VISITS,
    "filtered_visits": FILTERED_VISITS,
    "devices": DEVICES,
    "surveys": SURVEYS,
    "responses": RESPONSES,
    "survey_apps": SURVEY_APPS,
    "publisher_costs": PUBLISHER_COSTS,
}
