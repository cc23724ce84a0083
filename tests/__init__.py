"""Library tests. Set TEST_DATA_DIR to the folder that contains the sample extracts."""
