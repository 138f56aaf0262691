"""The four ledger inputs stored as Parquet tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CLIENTS_TABLE = "bank_clients"
ACCOUNTS_TABLE = "accounts"
OPERATIONS_TABLE = "operations"
RATES_TABLE = "currency_rates"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class LedgerTables:
    """Raw inputs: clients, accounts, operations (Amount as text) and rates
    (Rate as text). Nothing is validated or de-duplicated here."""

    clients: DataFrame
    accounts: DataFrame
    operations: DataFrame
    rates: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> "LedgerTables":
        return cls(
            clients=read_table(spark, folder, CLIENTS_TABLE),
            accounts=read_table(spark, folder, ACCOUNTS_TABLE),
            operations=read_table(spark, folder, OPERATIONS_TABLE),
            rates=read_table(spark, folder, RATES_TABLE),
        )

    def with_operations(self, operations: DataFrame) -> "LedgerTables":
        return LedgerTables(self.clients, self.accounts, operations, self.rates)
