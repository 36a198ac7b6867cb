"""Structured Streaming forms of the daily load, intraday bars and indicators.

Each stream keeps a checkpoint under its own folder, so a stop and restart
neither loses nor repeats input; sinks are written so that a replayed
micro-batch changes nothing.
"""
