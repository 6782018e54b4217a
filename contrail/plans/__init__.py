"""End-to-end jobs: each reads the landed tables from a folder and returns or publishes a result."""
