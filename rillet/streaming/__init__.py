"""Structured Streaming jobs.

Every job writes each micro-batch's result into its own folder
``<out>/batch_id=<n>`` with overwrite semantics, so a batch that Spark retries
after a failure replaces its earlier output instead of duplicating it.
State (running totals, open windows) lives in the checkpointed state store.
"""
