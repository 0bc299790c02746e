"""Compositions of operators into jobs: ingest, feature builds, publishing, backfills."""
