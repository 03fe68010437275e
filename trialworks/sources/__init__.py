"""Readers for raw line tables, export text files and zipped deliveries."""
