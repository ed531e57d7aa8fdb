"""Readers and writers: exports, topics, tables, reports and saved models."""
