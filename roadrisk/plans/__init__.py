"""Job orchestration: exports and the end-to-end pipeline from raw files to published results."""
