"""kassa: a bank-ledger warehouse on Spark.

Loads six delimited feeds (postings, balances, accounts, currencies, exchange
rates and the chart of accounts) into typed detail tables, computes daily
account turnover in roubles and the monthly Form 101 trial balance, exports
and re-imports the report as CSV, and keeps an audit log of every step.
"""

__version__ = "0.1.0"
