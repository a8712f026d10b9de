"""Spark jobs for a voter roll that is published periodically as dated full snapshots."""

__version__ = "0.1.0"
