"""Source tables: declared schemas, copy keys and de-duplicated access.

Raw chain exports are re-delivered now and then, so a table can hold the same
row twice.  Rows that agree on a table's copy key (block number, transaction
hash, trace id, block hash) are identical copies and must count once.  A
:class:`SourceTable` removes them lazily and only after the caller's own
filters and projection, so the de-duplication shuffle carries as few rows and
columns as possible.

Tables written by the ingest jobs are known by their day folders.  Their rows
are already unique, so that shuffle is skipped, and a date cutoff reads only
the folders it allows.  ``unique=True`` skips the shuffle for other tables
known to hold no copies.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.functions.columns import as_date, dated_up_to, utc_day
from chainbook.sources import files

ETH_BLOCKS_SCHEMA = (
    "number BIGINT, hash STRING, parent_hash STRING, timestamp TIMESTAMP, miner STRING, "
    "difficulty DECIMAL(38,0), size BIGINT, gas_limit BIGINT, gas_used BIGINT, "
    "transaction_count BIGINT, extra_data STRING"
)
ETH_TRANSACTIONS_SCHEMA = (
    "hash STRING, nonce BIGINT, transaction_index BIGINT, from_address STRING, to_address STRING, "
    "value DECIMAL(38,0), gas BIGINT, gas_price BIGINT, input STRING, receipt_gas_used BIGINT, "
    "receipt_contract_address STRING, receipt_status BIGINT, block_timestamp TIMESTAMP, "
    "block_number BIGINT, block_hash STRING"
)
ETH_TRACES_SCHEMA = (
    "trace_id STRING, transaction_hash STRING, transaction_index BIGINT, block_number BIGINT, "
    "block_timestamp TIMESTAMP, from_address STRING, to_address STRING, value DECIMAL(38,0), "
    "input STRING, trace_type STRING, call_type STRING, reward_type STRING, gas BIGINT, "
    "gas_used BIGINT, subtraces BIGINT, trace_address STRING, error STRING, status BIGINT"
)
CHAIN_BLOCKS_SCHEMA = "hash STRING, number BIGINT, timestamp TIMESTAMP, transaction_count BIGINT, size BIGINT"

# Internal name of the copy key while de-duplicating.
COPY_KEY = "_copy_key"
# Column that an ingested table's day folders are named after.
DAY_FOLDER = "block_date"

# Chain tag -> block table, in the column order of the cross-chain report.
CHAIN_TABLES = {
    "BTC": "btc_blocks",
    "ETH": "eth_blocks",
    "ETC": "etc_blocks",
    "ZEC": "zec_blocks",
    "DASH": "dash_blocks",
    "BCH": "bch_blocks",
    "LTC": "ltc_blocks",
}

# Table name -> (declared schema, copy key, event-time column).
TABLES = {
    "eth_blocks": (ETH_BLOCKS_SCHEMA, "number", "timestamp"),
    "eth_transactions": (ETH_TRANSACTIONS_SCHEMA, "hash", "block_timestamp"),
    "eth_traces": (ETH_TRACES_SCHEMA, "trace_id", "block_timestamp"),
    **{name: (CHAIN_BLOCKS_SCHEMA, "hash", "timestamp") for name in CHAIN_TABLES.values() if name != "eth_blocks"},
}


@dataclass(frozen=True)
class SourceTable:
    """A source DataFrame plus what is needed to read it correctly.

    ``key`` is the column whose equal values mark identical copies, or ``None``
    when the rows are known to be unique.  ``time_col`` is the event time used
    for date cutoffs, and ``day_col`` the column of its day folders, if it has any.
    """

    df: DataFrame
    key: str | None
    time_col: str
    day_col: str | None = None

    def dated(self, end=None, since: Column | None = None) -> DataFrame:
        """Stored rows dated from ``since`` (a timestamp) up to the day ``end``, reading only their day folders."""
        df = self.df
        if end is not None:
            df = df.where(dated_up_to(self.time_col, end))
            if self.day_col:
                df = df.where(F.col(self.day_col) <= F.lit(as_date(end)))
        if since is not None:
            df = df.where(F.col(self.time_col) >= since)
            if self.day_col:
                df = df.where(F.col(self.day_col) >= utc_day(since))
        return df

    def rows(self, columns=None, where: Column | None = None, end=None) -> DataFrame:
        """Distinct rows dated up to ``end`` that satisfy ``where``, projected to ``columns``.

        Filters run before de-duplication, which is valid because copies are
        identical, so only surviving rows are shuffled.  Columns may be names or
        aliased expressions.
        """
        df = self.dated(end)
        if where is not None:
            df = df.where(where)
        if self.key is None:
            return df.drop(DAY_FOLDER) if columns is None else df.select(*columns)
        if columns is None:
            return df.dropDuplicates([self.key])
        return self._distinct(df, columns)

    def _distinct(self, df: DataFrame, columns, cluster: list[str] | None = None) -> DataFrame:
        """Distinct ``(copy key, columns)`` rows, with the key dropped unless asked for.

        Copies agree on every column, so grouping on the key together with the
        projected columns keeps one row per key.  Grouping on plain columns
        plans a hash aggregate with a map-side partial, unlike keeping the first
        value of each column per key.
        """
        names = [c for c in columns if isinstance(c, str)]
        extra = [] if self.key in names else [F.col(self.key).alias(COPY_KEY)]
        projected = df.select(*columns, *extra)
        if cluster:
            projected = projected.repartition(*cluster)
        distinct = projected.distinct()
        return distinct.drop(COPY_KEY) if extra else distinct

    def clustered_rows(self, columns, cluster: list[str], where: Column | None = None, end=None) -> DataFrame:
        """Like :meth:`rows`, but hash-partitioned on ``cluster`` before de-duplicating.

        ``cluster`` is a subset of the distinct columns, so the de-duplication
        runs inside that partitioning, and a join or aggregate on ``cluster``
        that follows needs no second exchange.
        """
        if self.key is None:
            return self.rows(columns, where, end)
        df = self.dated(end)
        if where is not None:
            df = df.where(where)
        return self._distinct(df, columns, cluster)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table under a data folder: ``name.parquet`` or a ``name`` folder."""
    single = os.path.join(data_dir, f"{name}.parquet")
    return single if files.exists(SparkSession.active(), single) else os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str, unique: bool = False) -> SourceTable:
    """Open a source table, raw or ingested, with its declared schema (no inference)."""
    schema, key, time_col = TABLES[name]
    path = table_path(data_dir, name)
    if files.partitioned_by(spark, path, DAY_FOLDER):
        df = spark.read.schema(f"{schema}, {DAY_FOLDER} DATE").parquet(path)
        return SourceTable(df, None, time_col, DAY_FOLDER)
    return SourceTable(spark.read.schema(schema).parquet(path), None if unique else key, time_col)


def source(df: DataFrame, name: str, unique: bool = False) -> SourceTable:
    """Wrap an existing DataFrame of a known table (for callers holding their own data)."""
    _, key, time_col = TABLES[name]
    return SourceTable(df, None if unique else key, time_col)


@dataclass(frozen=True)
class EthSources:
    """The three tables the double-entry ledger is built from."""

    traces: SourceTable
    transactions: SourceTable
    blocks: SourceTable


def eth_sources(spark: SparkSession, data_dir: str, unique: bool = False) -> EthSources:
    return EthSources(
        traces=read_table(spark, data_dir, "eth_traces", unique),
        transactions=read_table(spark, data_dir, "eth_transactions", unique),
        blocks=read_table(spark, data_dir, "eth_blocks", unique),
    )


def chain_block_sources(spark: SparkSession, data_dir: str, unique: bool = False) -> dict[str, SourceTable]:
    """Block tables of all seven chains keyed by chain tag."""
    out = {}
    for chain, name in CHAIN_TABLES.items():
        table = read_table(spark, data_dir, name, unique)
        # Every chain is de-duplicated by block hash, Ethereum included.
        out[chain] = table if table.key is None else replace(table, key="hash")
    return out
