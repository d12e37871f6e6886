"""Streaming jobs. Each ingests files as they arrive and incrementally updates a table in ``out_dir``.

A job processes all available files and returns its table. Rerunning it with the same ``out_dir``
resumes from its checkpoint. Late data is never dropped, so there are no watermarks, and results
are independent of arrival order, micro-batch boundaries and restarts.
"""
