"""Readers for stored tables, saved feed documents and relational sources."""
