"""Wicketry: a PySpark toolkit that turns landed ball-by-ball cricket JSON into a
checked star schema, plus the scorecards, statistics and data-quality reports
built on it.

Layers:

* ``sources``   -- reading the landing tables, parsing documents, writing tables.
* ``functions`` -- column expressions (JSON leaves with null tokens, calendar parts).
* ``operators`` -- reusable DataFrame operators (flattening, numbering, checks).
* ``plans``     -- the cricket pipeline and reports, composed from the above.
* ``streaming`` -- incremental loads and live aggregates on Structured Streaming.
* ``jobs``      -- one entry point per report, taking ``(spark, source_dir)``.
"""

__all__ = ["jobs"]
