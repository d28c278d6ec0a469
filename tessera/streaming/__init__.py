"""Restartable incremental jobs: file streams with exactly-once sinks and batch merges."""
