"""Structured Streaming jobs that keep silver, reports and quarantine tables current as data lands."""
