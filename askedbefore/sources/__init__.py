"""Readers and writers: raw exports, databases, stored tables and reports."""
