"""Readers for file trees, JSON exports, CSV hand-offs, run archives and Parquet datasets."""
