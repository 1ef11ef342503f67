"""Structured Streaming jobs that keep a shop's tables current as rows arrive.

Each ``keep_…`` or ``…_continuously`` function takes a shop and a streaming DataFrame from any
source and returns the running query. Each ``stream_…`` function feeds it the files in a data
folder, waits until they are all applied, and returns the resulting table; calling it again with
the same ``shop_dir`` resumes with the files added since.

Totals here are lifetime totals and a row is never too late, so there are no watermarks.
"""
