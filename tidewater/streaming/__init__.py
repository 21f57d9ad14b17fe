"""Structured Streaming jobs: topic ingestion, event counts, sessions, word counts and replay.

Every stream keeps its progress and state in a checkpoint folder, so a stopped
or failed query restarts where it left off without losing or repeating input.
"""
