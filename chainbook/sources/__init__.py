"""Readers for the chain tables and the jobs that load raw files into clean tables."""

from chainbook.sources.tables import (
    CHAIN_TABLES,
    TABLES,
    EthSources,
    SourceTable,
    chain_block_sources,
    eth_sources,
    read_table,
    source,
    table_path,
)

__all__ = [
    "CHAIN_TABLES",
    "TABLES",
    "EthSources",
    "SourceTable",
    "chain_block_sources",
    "eth_sources",
    "read_table",
    "source",
    "table_path",
]
