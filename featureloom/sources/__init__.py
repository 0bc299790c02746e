"""Readers and writers: raw drops, date-partitioned tables, lake commit logs, seeds."""
