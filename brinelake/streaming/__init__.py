"""Structured Streaming jobs: checkpointed landing, streaming silver and streaming marts."""
