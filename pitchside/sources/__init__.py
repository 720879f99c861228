"""Readers and writers: declared table schemas, CSV files and stored web pages."""
