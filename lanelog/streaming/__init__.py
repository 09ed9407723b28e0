"""Structured Streaming jobs over a landing folder.

Records arrive hours or months late, so no job sets a watermark: nothing is dropped, and the result
does not depend on micro-batch boundaries or arrival order. Each job keeps its checkpoint inside its
output table's folder and commits each batch atomically with its batch ID, so it can be stopped and
restarted at any time.
"""
