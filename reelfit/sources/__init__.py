"""Readers and writers for tables, text files, zip archives, CSV splits and committed outputs."""
