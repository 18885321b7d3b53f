"""Readers and writers: landed raw tables in, stage tables and exports out."""
