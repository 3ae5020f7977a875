"""Structured Streaming jobs: lifecycle requests, order intake, account requests, feeds and live reports."""
