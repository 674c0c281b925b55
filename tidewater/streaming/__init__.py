"""Structured Streaming jobs: incremental ingest, stream refinement and stateful reports.

Every query is checkpointed and runs with ``trigger(availableNow=True)`` by default: it takes
everything not yet processed, then stops, and a restart resumes from the checkpoint.
"""
