"""Scans, sinks and saved artefacts."""
