"""Structured Streaming versions of the ingest, feature and sequential jobs.

``jobs`` builds the streaming queries; ``stateful`` holds the per-run state
machines they run with ``transformWithStateInPandas``.
"""
