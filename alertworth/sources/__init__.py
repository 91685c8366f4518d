"""Readers for input tables and workbooks, and writers for stage files, persisted tables and messages."""
