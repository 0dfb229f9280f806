"""chainbook: ledger analytics for account-based blockchains on Apache Spark.

From tables of blocks, transactions and traces it builds an exact double-entry
ledger and derives daily balances, rich lists, wealth inequality, issued
supply, hashrate, miner activity, transfer graphs and cross-chain transaction
counts.  Every analytic is a lazy function from DataFrames to a DataFrame made
of built-in Spark expressions; batch, incremental and streaming jobs share it.
"""

__version__ = "0.1.0"
