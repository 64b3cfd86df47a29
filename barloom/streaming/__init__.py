"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job streams one input table and stores its output tables and checkpoint in ``output_dir``; these must be
kept together. A job restarted on the same directory resumes from its checkpoint. No watermarks are used,
because late bars, snapshots and calls must always be processed.

From the command line, a job triggers every 30 seconds unless ``--once`` is given. From Python, it runs once and
returns its table unless it is passed a recurring ``Schedule()``.
"""
