"""Readers for the flight tables, raw extract text and zip archives."""
