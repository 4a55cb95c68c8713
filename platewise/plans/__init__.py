"""Domain models: staging, daily models, the report, checks, summaries and analyses."""
