"""Column roles of the subscriber extract.

The extract is a wide monthly table: four key columns, usage measures, 21
categorical codes, lifetime and household facts, and the ``churn`` label.
Everything the jobs need (feature lists, categorical lists, the declared schema
used to parse raw CSV deliveries) is derived from the one DDL string below, so
the parsing, profiling and feature code always agree on names, types and order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 100 columns of a delivered subscriber record, in file order, as Spark DDL.
SUBSCRIBER_DDL = (
    "customer_id bigint, account_id bigint, snapshot_month date, extracted_at timestamp, "
    "rev_avg double, mou_avg double, recurring_chg_avg double, dir_assist_avg double, "
    "over_mou_avg double, over_rev_avg double, voice_over_avg double, data_over_avg double, "
    "roam_avg double, drop_voice_avg double, drop_data_avg double, block_voice_avg double, "
    "block_data_avg double, unans_voice_avg double, unans_data_avg double, plain_voice_avg double, "
    "plain_data_avg double, sms_recv_avg double, comp_voice_avg double, comp_data_avg double, "
    "new_cell string, crclscod string, asl_flag string, prizm_social_one string, area string, "
    "dualband string, refurb_new string, hnd_webcap string, ownrent string, dwlltype string, "
    "marital string, infobase string, HHstatin string, dwllsize string, ethnic string, "
    "kid0_2 string, kid3_5 string, kid6_10 string, kid11_15 string, kid16_17 string, creditcd string, "
    "care_calls_avg double, care_mou_avg double, care_rnd_mou_avg double, care_comp_avg double, "
    "short_calls_avg double, threeway_avg double, threeway_mou_avg double, comp_voice_mou_avg double, "
    "out_voice_mou_avg double, out_calls_avg double, in_calls_avg double, peak_voice_avg double, "
    "peak_data_avg double, offpeak_voice_avg double, offpeak_data_avg double, peak_voice_mou_avg double, "
    "offpeak_voice_mou_avg double, drop_block_avg double, attempt_calls_avg double, comp_calls_avg double, "
    "recv_mou_avg double, callwait_avg double, callfwd_avg double, change_mou double, change_rev double, "
    "tenure_months int, unique_subs int, active_subs int, handsets int, handset_models int, "
    "handset_price double, truck int, rv int, residence_years int, adults int, income_band int, "
    "cars int, foreign_travel int, equip_days int, total_calls bigint, total_mou double, "
    "total_rev double, adj_rev double, adj_mou double, adj_calls bigint, life_rev_avg double, "
    "life_mou_avg double, life_calls_avg double, avg3_mou double, avg3_calls double, avg3_rev double, "
    "avg6_mou double, avg6_calls double, avg6_rev double, churn int"
)

_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(),
}


def parse_simple_ddl(ddl: str) -> T.StructType:
    """Parse a flat ``name type, ...`` DDL string without needing a SparkContext."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


SUBSCRIBER_SCHEMA: T.StructType = parse_simple_ddl(SUBSCRIBER_DDL)

KEY = "customer_id"
VERSION = "extracted_at"
LABEL = "churn"
# Identifiers never enter a feature vector.
ID_COLUMNS = ("customer_id", "account_id")

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType, T.ByteType)
FLOAT_TYPES = (T.DoubleType, T.FloatType)


def is_numeric(field: T.StructField) -> bool:
    return isinstance(field.dataType, NUMERIC_TYPES)


def is_float(field: T.StructField) -> bool:
    return isinstance(field.dataType, FLOAT_TYPES)


def categorical_columns(schema: T.StructType) -> list[str]:
    """String columns in table order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_measures(schema: T.StructType, label: str = LABEL,
                     exclude: tuple[str, ...] = ID_COLUMNS) -> list[str]:
    """Numeric columns that are measures: not the label, not an identifier."""
    skip = set(exclude) | {label}
    return [f.name for f in schema.fields if is_numeric(f) and f.name not in skip]


def feature_columns(schema: T.StructType, label: str = LABEL,
                    exclude: tuple[str, ...] = ID_COLUMNS) -> tuple[list[str], list[str]]:
    """(numeric measures, categorical columns) that make up a feature vector."""
    return numeric_measures(schema, label, exclude), categorical_columns(schema)


def index_column(name: str) -> str:
    """Name of the dictionary-index column appended for a categorical column."""
    return f"{name}Index"


def feature_names(schema: T.StructType, label: str = LABEL,
                  exclude: tuple[str, ...] = ID_COLUMNS) -> list[str]:
    """Names of the assembled vector positions: measures, then category indexes."""
    numeric, cats = feature_columns(schema, label, exclude)
    return numeric + [index_column(c) for c in cats]


def spark_type_name(dt: T.DataType) -> str:
    """Spark's short SQL name for a type (bigint, int, double, string, ...)."""
    return dt.simpleString()
