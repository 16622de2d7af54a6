"""Readers and writers: raw files, typed tables, keyed tables and relational databases."""
