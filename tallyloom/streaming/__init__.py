"""Streaming jobs. Each incrementally processes new input files, then returns its output table.

Rerunning a job with the same ``output_dir`` resumes where it stopped, so running it on a schedule
keeps the output up to date. There is no watermark: duplicates may arrive days apart, and late data
is never dropped.
"""
