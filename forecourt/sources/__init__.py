"""Readers for Parquet tables, upload folders, CSV text and upload notifications."""
