"""Structured Streaming jobs that keep warehouse tables current as raw rows land."""
