"""End-to-end jobs: masters and their incremental loads, the daily run, reports."""
