"""Declared schemas of the five raw tables of a loyalty-programme experiment.

Reading with a declared schema avoids a type-inference pass over the data and
fixes the types every operator relies on. Dates of ``members`` arrive as text
and are parsed by :func:`liftwright.sources.readers.members_scan`.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MEMBERS = StructType([
    StructField("client_id", StringType()),
    StructField("first_issue_date", StringType()),
    StructField("first_redeem_date", StringType()),
    StructField("age", DoubleType()),
    StructField("gender", StringType()),
])

PRODUCT_CATALOG = StructType([
    StructField("product_id", StringType()),
    StructField("level_1", StringType()),
    StructField("level_2", StringType()),
    StructField("level_3", StringType()),
    StructField("level_4", StringType()),
    StructField("segment_id", LongType()),
    StructField("brand_id", StringType()),
    StructField("vendor_id", StringType()),
    StructField("netto", DoubleType()),
    StructField("is_own_trademark", IntegerType()),
    StructField("is_alcohol", IntegerType()),
])

PURCHASE_LINES = StructType([
    StructField("client_id", StringType()),
    StructField("transaction_id", StringType()),
    StructField("transaction_datetime", TimestampNTZType()),
    StructField("regular_points_received", DoubleType()),
    StructField("express_points_received", DoubleType()),
    StructField("regular_points_spent", DoubleType()),
    StructField("express_points_spent", DoubleType()),
    StructField("purchase_sum", DoubleType()),
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("product_quantity", DoubleType()),
    StructField("trn_sum_from_iss", DoubleType()),
    StructField("trn_sum_from_red", DoubleType()),
])

CAMPAIGN_TRAIN = StructType([
    StructField("client_id", StringType()),
    StructField("treatment_flg", IntegerType()),
    StructField("target", IntegerType()),
])

CAMPAIGN_TEST = StructType([
    StructField("client_id", StringType()),
])

SCHEMAS = {
    "members": MEMBERS,
    "product_catalog": PRODUCT_CATALOG,
    "purchase_lines": PURCHASE_LINES,
    "campaign_train": CAMPAIGN_TRAIN,
    "campaign_test": CAMPAIGN_TEST,
}

SMALL_TABLES = ("members", "product_catalog", "campaign_train", "campaign_test")
