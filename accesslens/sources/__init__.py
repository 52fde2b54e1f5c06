"""Readers and writers: raw log text, tab-separated logs, stored tables and reports."""
