"""Tables maintained incrementally by Structured Streaming."""
