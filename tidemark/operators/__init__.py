"""Reusable DataFrame operators: scans, windows, watermarks, joins, gates, timers."""
