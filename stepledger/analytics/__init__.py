"""Reports and analyses. Each is a read-only transformation of DataFrames into a new DataFrame."""
