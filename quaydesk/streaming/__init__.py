"""Structured Streaming jobs. None sets a watermark, because late-arriving messages must never be dropped."""
