"""Bronze, silver and gold tables for transactions and market feeds, in batch and streaming."""
