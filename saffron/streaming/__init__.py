"""Incremental jobs: keep the transactions and daily tables current as exports land."""

from saffron.streaming.transactions import (
    read_daily_table,
    run_daily_revenue,
    run_transactions,
    stream_daily_revenue,
    stream_transactions,
)

__all__ = [
    "read_daily_table",
    "run_daily_revenue",
    "run_transactions",
    "stream_daily_revenue",
    "stream_transactions",
]
