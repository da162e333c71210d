"""Readers and writers: corpora from raw tables and files, results to folders."""
