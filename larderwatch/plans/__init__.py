"""Jobs that modify an alert store: set up, stage, publish, load, backfill, rebuild and clear."""
