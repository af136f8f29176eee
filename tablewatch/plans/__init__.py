"""End-to-end jobs: the daily quality run, backfills, the engagement job and table merges."""
