"""Readers and writers for tables, CSV files, brokers, the market feed and serving targets."""
