"""Readers and writers: campaign tables, CSV export parsing, snapshots, feeds, commit logs."""
