"""Incremental maintenance of the cleaned orders table: batch merges and a file stream."""
