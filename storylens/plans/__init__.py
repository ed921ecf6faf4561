"""Composed jobs: daily ingest, the gated daily run, backfills and the dashboard refresh."""
