"""Structured Streaming: file and table sources, table sinks, the order hops and the pipeline."""
