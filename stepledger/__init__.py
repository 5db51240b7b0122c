"""Load and analyse daily activity-tracker records with PySpark."""

__version__ = "0.1.0"
