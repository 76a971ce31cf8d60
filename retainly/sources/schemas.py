"""Declared schemas of the four raw tables.

Money is exact ``decimal(14,2)``; loan times carry no zone
(``timestamp_ntz``); the payment value date is a ``date``.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(14, 2)

SUBSCRIBERS = StructType(
    [
        StructField("customerID", StringType()),
        StructField("gender", StringType()),
        StructField("SeniorCitizen", StringType()),
        StructField("Partner", StringType()),
        StructField("Dependents", StringType()),
        StructField("tenure", IntegerType()),
        StructField("InternetService", StringType()),
        StructField("Contract", StringType()),
        StructField("PaperlessBilling", StringType()),
        StructField("PaymentMethod", StringType()),
        StructField("MonthlyCharges", DoubleType()),
        StructField("TotalCharges", StringType()),
        StructField("Churn", StringType()),
    ]
)

SNAPSHOTS = StructType(
    [
        StructField("snapshot_date", DateType()),
        StructField("customerID", StringType()),
        StructField("tenure", IntegerType()),
        StructField("InternetService", StringType()),
        StructField("Contract", StringType()),
        StructField("PaymentMethod", StringType()),
        StructField("MonthlyCharges", DoubleType()),
        StructField("Churn", StringType()),
    ]
)

INSTALMENTS = StructType(
    [
        StructField("loan_id", StringType()),
        StructField("partner_id", StringType()),
        StructField("discount", MONEY),
        StructField("amount_to_pay", MONEY),
        StructField("created_at", TimestampNTZType()),
        StructField("entered_at", TimestampNTZType()),
        StructField("deleted_at", TimestampNTZType()),
    ]
)

COLLECTIONS = StructType(
    [
        StructField("partner_id", StringType()),
        StructField("loan_id", StringType()),
        StructField("amount_paid", MONEY),
        StructField("self_payment", MONEY),
        StructField("auto_debit", MONEY),
        StructField("balance_before", MONEY),
        StructField("balance_after", MONEY),
        StructField("paid_at", DateType()),
        StructField("created_at", TimestampNTZType()),
    ]
)

SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "subscriber_snapshots": SNAPSHOTS,
    "customer_instalments": INSTALMENTS,
    "customer_collections": COLLECTIONS,
}

# DDL of the typed loan tables. The three money parts that a servicer may
# omit default to 0; the default fills an absent column, never an explicit
# NULL.
INSTALMENTS_DDL = """
    loan_id VARCHAR(100),
    partner_id STRING NOT NULL,
    discount DECIMAL(14,2) DEFAULT 0,
    amount_to_pay DECIMAL(14,2) NOT NULL,
    created_at TIMESTAMP_NTZ NOT NULL,
    entered_at TIMESTAMP_NTZ,
    deleted_at TIMESTAMP_NTZ
"""

COLLECTIONS_DDL = """
    partner_id STRING NOT NULL,
    loan_id VARCHAR(100) NOT NULL,
    amount_paid DECIMAL(14,2) NOT NULL,
    self_payment DECIMAL(14,2) DEFAULT 0,
    auto_debit DECIMAL(14,2) DEFAULT 0,
    balance_before DECIMAL(14,2),
    balance_after DECIMAL(14,2),
    paid_at DATE,
    created_at TIMESTAMP_NTZ
"""
