"""End-to-end jobs: each reads the tables under a data folder and returns its result."""
