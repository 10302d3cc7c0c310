"""Tables updated incrementally by Structured Streaming as files, lines and reports arrive.

Logs can arrive weeks late, out of order or duplicated. No stream uses a watermark, so late data is
never dropped: after each micro-batch, a table matches the batch result over all data received.
"""
