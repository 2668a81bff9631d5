"""Structured Streaming jobs: request polls and delivery runs as unbounded inputs."""
