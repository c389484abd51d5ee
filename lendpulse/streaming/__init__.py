"""Structured Streaming jobs that incrementally update stored tables.

Sources can deliver duplicates and rows that are weeks late, so no job sets a watermark. Late data is never dropped,
and results are independent of input order and batching. Each `start_` function takes streams from any source and a
`Job` folder, and resumes when restarted with the same folder. The corresponding `run_` function streams a table's
files, stops once all available data is processed and returns the result.
"""
