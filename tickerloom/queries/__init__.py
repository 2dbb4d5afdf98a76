"""All reports and jobs, exposed as ``(spark, data) -> DataFrame`` functions.

``data`` is either a directory containing the landed feeds and an extract of the stored tables, or a ``Context`` for a
live warehouse or custom settings. Queries never modify it: jobs are dry-run against a scratch warehouse seeded with
the same rows, and the query returns what the job wrote there.
"""
