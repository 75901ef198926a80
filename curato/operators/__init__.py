"""General table operators: ordered deduplication, upserts and snapshot
maintenance, price reconstruction and data-quality checks."""
