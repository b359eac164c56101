"""Tests of the wareflow jobs (run with TEST_DATA_DIR set)."""
