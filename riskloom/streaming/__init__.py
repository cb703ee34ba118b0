"""Structured Streaming jobs over file sources.

Each job takes the same arguments as a batch job, plus a ``Pace``. By default it processes all available files
and returns its output table. When restarted with the same ``output_dir``, it resumes with the files that arrived since.

Results must be exact no matter how late a row or its duplicate arrives, which rules out watermarks. Unbounded state is
therefore kept in tables rather than on the executors. Every write is tagged with its micro-batch ID, so replaying a
batch after a failure is idempotent.
"""
