"""Daily reporting marts over a bank's double-entry payment ledger, built on Spark.

The library reads clients, accounts, postings and currency rates, prices each
posting in roubles, classifies payments by counter-account, counterparty type
and payment-comment keywords, and produces three day-partitioned marts:
payments per account, turnover per account and turnover per client. It also
checks input quality, streams postings into the marts, and offers ledger
analytics. Every function takes DataFrames or paths and returns DataFrames;
the caller owns the SparkSession.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
