"""Readers and writers: raw tables, text and whole-file folders, message transports."""
