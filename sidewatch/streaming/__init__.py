"""Structured Streaming jobs that update tables and emit alerts as files arrive.

Every job exposes `start`, which takes a streaming DataFrame as input, and `read`, which returns the
stored result. Each job keeps its output and checkpoint under a single path, and can be stopped and
restarted at any time without losing or duplicating rows.
"""
