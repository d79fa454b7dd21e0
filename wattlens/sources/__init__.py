"""Readers and writers: the published table, delivered export files and prepared text."""
