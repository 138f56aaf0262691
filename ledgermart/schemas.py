"""Declared schemas of the four inputs and the three marts.

Ids are 64-bit. Money is exact: amounts are decimals with 2 places, rates
decimals with 6 places, and their products keep every digit until a measure is
rounded. Published mart columns are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 2)
RATE_TYPE = T.DecimalType(18, 6)

CLIENTS = T.StructType([
    T.StructField("ClientId", T.LongType()),
    T.StructField("ClientName", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Form", T.StringType()),
    T.StructField("RegisterDate", T.DateType()),
])

ACCOUNTS = T.StructType([
    T.StructField("AccountId", T.LongType()),
    T.StructField("AccountNum", T.StringType()),
    T.StructField("ClientId", T.LongType()),
    T.StructField("DateOpen", T.DateType()),
])

# The ledger as it arrives in a daily file; Amount is still text.
OPERATIONS = T.StructType([
    T.StructField("AccountDb", T.LongType()),
    T.StructField("AccountCR", T.LongType()),
    T.StructField("DateOp", T.DateType()),
    T.StructField("Amount", T.StringType()),
    T.StructField("Currency", T.StringType()),
    T.StructField("Comment", T.StringType()),
])

OPERATIONS_LOADED = T.StructType(
    OPERATIONS.fields + [T.StructField("LoadedAt", T.TimestampType())])

RATES = T.StructType([
    T.StructField("Currency", T.StringType()),
    T.StructField("Rate", T.StringType()),
    T.StructField("RateDate", T.DateType()),
])

MEASURE_COLUMNS = ("PaymentAmt", "EnrollementAmt", "TaxAmt", "ClearAmt",
                   "CarsAmt", "FoodAmt", "FLAmt")

CORPORATE_PAYMENTS = T.StructType(
    [T.StructField("AccountId", T.LongType()), T.StructField("ClientId", T.LongType())]
    + [T.StructField(name, T.DoubleType()) for name in MEASURE_COLUMNS]
    + [T.StructField("CutoffDt", T.DateType())])

CORPORATE_ACCOUNT = T.StructType([
    T.StructField("AccountId", T.LongType()),
    T.StructField("AccountNum", T.StringType()),
    T.StructField("DateOpen", T.DateType()),
    T.StructField("ClientId", T.LongType()),
    T.StructField("ClientName", T.StringType()),
    T.StructField("TotalAmt", T.DoubleType()),
    T.StructField("CutoffDt", T.DateType()),
])

CORPORATE_INFO = T.StructType([
    T.StructField("ClientId", T.LongType()),
    T.StructField("ClientName", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Form", T.StringType()),
    T.StructField("RegisterDate", T.DateType()),
    T.StructField("TotalAmt", T.DoubleType()),
    T.StructField("CutoffDt", T.DateType()),
])

MARTS = {
    "corporate_payments": CORPORATE_PAYMENTS,
    "corporate_account": CORPORATE_ACCOUNT,
    "corporate_info": CORPORATE_INFO,
}

MANIFEST = T.StructType([
    T.StructField("mart", T.StringType()),
    T.StructField("CutoffDt", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total", T.DoubleType()),
])
