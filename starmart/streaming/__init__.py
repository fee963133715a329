"""Tables maintained incrementally with Structured Streaming.

These jobs use no watermarks, because reports must be counted no matter how late they arrive.
Results are independent of micro-batch boundaries, row order and restarts.
"""
