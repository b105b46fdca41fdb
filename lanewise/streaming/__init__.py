"""Structured Streaming jobs that incrementally update output tables as files arrive."""
