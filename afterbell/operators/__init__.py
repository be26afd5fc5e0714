"""Composable DataFrame transformations that do not publish any output.

A *bar* is one instrument's market data for one session. Raw feeds may contain any number of rows
per key, so operators first reduce them with partial aggregation. This leaves at most one row per
key and calendar day, which keeps per-symbol window partitions small.
"""
