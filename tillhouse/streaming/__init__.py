"""Structured Streaming jobs. None sets a watermark, because POS terminals resend and correct sales months late."""
