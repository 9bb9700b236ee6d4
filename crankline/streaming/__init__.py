"""Structured Streaming entry points. Their results do not depend on batch boundaries or restarts."""
