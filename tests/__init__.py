"""Library tests. ``TEST_DATA_DIR`` must point to a folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
