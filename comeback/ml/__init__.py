"""Spark ML transformers that are fitted on training users and can be saved and chained in pipelines."""
