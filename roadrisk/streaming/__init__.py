"""Structured Streaming jobs that incrementally update stored results as records arrive.

Records can arrive weeks late and more than once, and none may be dropped, so no job uses a watermark. Every job can be
stopped at any time and restarted from the same folder.
"""
