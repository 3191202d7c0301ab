"""Readers for delimited files, plain text and raw record lines."""
