"""Library test suite. Set the ``TEST_DATA_DIR`` environment variable to the sample data directory."""
