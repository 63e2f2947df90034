"""The activity log: batch queries and Structured Streaming jobs."""
