"""Streaming and incremental jobs: keyed tables fed batch by batch."""
