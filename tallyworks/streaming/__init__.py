"""Structured Streaming jobs that update results incrementally as rows arrive.

No job sets a watermark: corrections and redelivered loads arrive weeks late and must not be dropped.
"""
