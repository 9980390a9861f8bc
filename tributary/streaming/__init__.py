"""Structured Streaming jobs: topic to lake, previews, change history and replicas."""
