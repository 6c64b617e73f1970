"""Incremental (Structured Streaming) variants of batch loaders."""
