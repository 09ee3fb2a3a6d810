"""Long-running (Structured Streaming) forms of the jobs."""
