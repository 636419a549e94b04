"""Models fitted on the stored tables with Spark aggregates and MLlib."""
