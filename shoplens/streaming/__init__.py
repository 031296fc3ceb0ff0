"""Live payment counters with Structured Streaming."""
