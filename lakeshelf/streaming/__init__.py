"""Incremental ingestion, streaming sinks and the multi-hop pipelines."""
