"""Readers: the source table, landing-zone files, topics and the lake."""
