"""Statistical models fitted on the silver and gold tables."""
