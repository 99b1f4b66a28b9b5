"""Structured Streaming jobs, with the same calling convention as those in ``moodtape.plans``.

Each job consumes rows that land in its input tables and rows appended to them by other jobs and streams.
By default it processes all available data and returns its table; with ``every="1 minute"`` it keeps running.
When restarted with the same ``work_dir``, it resumes from its checkpoint.

Late rows are never dropped, so no job sets a watermark. Submitted URLs, domains and dates are kept in Spark's
state store. Where other jobs need the same rows (polls, scores, asset hours), the output table holds the state.
"""
