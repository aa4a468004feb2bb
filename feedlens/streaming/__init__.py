"""Structured Streaming: sources, idempotent sinks and the streaming jobs.

Sinks write each micro-batch into its own ``batch_id=<n>`` folder with
overwrite semantics, so a batch replayed after a restart (same id, same
offsets, recorded in the checkpoint) replaces exactly its own output.
"""
