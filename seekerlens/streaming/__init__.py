"""Structured Streaming jobs that update tables as event files arrive in a landing directory.

Events can be months late or future-dated, so no job uses a watermark, which would drop events.
Instead, state stays small by storing a fixed-size row per user rather than individual events.
"""
