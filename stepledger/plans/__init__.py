"""End-to-end jobs that read directories and tables and write their results."""
