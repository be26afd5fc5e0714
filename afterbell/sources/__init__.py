"""Readers for the feed tables and for the CSV files and ZIP archives that the exchange sends."""
