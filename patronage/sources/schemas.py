"""Input table schemas and the column groups used by reports."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


PURCHASE_FIELDS = _build_fields(
    customer_id=_LONG,
    purchase_ts=_TIME,
    product_category=_TEXT,
    product_price=_LONG,
    quantity=_LONG,
    total_amount=_LONG,
    payment_method=_TEXT,
    customer_age=_LONG,
    returned=_DOUBLE,
    customer_name=_TEXT,
    age=_LONG,
    gender=_TEXT,
    churn=_INT,
)
PURCHASE_COLUMNS = [field.name for field in PURCHASE_FIELDS]

# CSV export header, in the same order as PURCHASE_FIELDS.
EXPORT_HEADER = [
    "Customer ID",
    "Purchase Date",
    "Product Category",
    "Product Price",
    "Quantity",
    "Total Purchase Amount",
    "Payment Method",
    "Customer Age",
    "Returns",
    "Customer Name",
    "Age",
    "Gender",
    "Churn",
]

PURCHASES = StructType(_build_fields(txn_id=_LONG) + PURCHASE_FIELDS)
PURCHASE_FEED = StructType(
    _build_fields(feed_id=_LONG, batch_no=_INT) + PURCHASE_FIELDS
)
EXPORT_LINES = StructType(
    _build_fields(line_id=_LONG, file_name=_TEXT, line_no=_LONG, raw_line=_TEXT)
)
MODEL_OUTPUTS = StructType(
    _build_fields(fold=_INT, model=_TEXT, customer_id=_LONG, label=_INT, score=_DOUBLE)
)
CUSTOMERS = StructType(
    _build_fields(
        customer_id=_LONG,
        total_spend=_LONG,
        mean_spend=_DOUBLE,
        median_price=_DOUBLE,
        total_quantity=_LONG,
        mean_quantity=_DOUBLE,
        return_rate=_DOUBLE,
        n_orders=_LONG,
        last_ts=_TIME,
        first_ts=_TIME,
        weekend_share=_DOUBLE,
        is_male=_INT,
        churn=_INT,
        age=_LONG,
        mean_gap_days=_DOUBLE,
        life_months=_INT,
        recency_days=_LONG,
        age_18_30=_INT,
        age_30_70=_INT,
        category_apparel=_DOUBLE,
        category_garden=_DOUBLE,
        category_pantry=_DOUBLE,
        category_toys=_DOUBLE,
        payment_card=_DOUBLE,
        payment_cash=_DOUBLE,
        payment_wallet=_DOUBLE,
        cltv=_DOUBLE,
    )
)

TABLES = {
    "purchases": PURCHASES,
    "purchase_feed": PURCHASE_FEED,
    "export_lines": EXPORT_LINES,
    "train_customers": CUSTOMERS,
    "test_customers": CUSTOMERS,
    "model_outputs": MODEL_OUTPUTS,
}

# Business key used to match a correction to its purchase.
PURCHASE_KEY = ["customer_id", "purchase_ts"]

MEASURES = ["product_price", "quantity", "total_amount", "customer_age"]
FLAGS = ["returned", "churn"]
CATEGORICALS = ["product_category", "payment_method", "gender"]

# Customer-level columns of the purchase log, which should be constant across a customer's purchases.
CUSTOMER_ATTRIBUTES = ["churn", "gender", "customer_name", "customer_age"]


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise ``ValueError`` listing the missing ones."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")
    return df


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names in schema order, omitting those in ``exclude``."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]
