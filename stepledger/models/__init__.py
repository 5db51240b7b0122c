"""Models trained on typed records. Spark aggregates; only fixed-size summaries are collected."""
