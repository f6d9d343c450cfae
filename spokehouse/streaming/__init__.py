"""Structured Streaming jobs. None uses a watermark: exports are revised months later, so late data is never dropped."""
