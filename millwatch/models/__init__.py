"""Machine learning detectors. Each is fitted on Spark, saved to a folder, and loaded from there for scoring."""
