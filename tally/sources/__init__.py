"""Readers: line tables, text folders, CSV, lookup files and the message feed."""
