"""Run the load plans over landing zones with Structured Streaming."""
