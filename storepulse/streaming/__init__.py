"""The long-running jobs as Structured Streaming queries."""
