"""tagpulse: windowed hashtag trend analytics on Spark.

Posts arrive as a live feed, as an archive captured batch by batch, or as raw
JSON lines landed in files.  The library turns them into tag occurrences,
scores every tag over sliding and tumbling windows (volume, per-pane unique
authors, activeness, exact and estimated distinct authors), ranks each
window's leaders, renders report lines and topic records, and runs the same
plans as Structured Streaming jobs with checkpoints.

Packages:

* ``functions`` - column expressions (tag splitting, keyword patterns, time).
* ``sources``   - table schemas, readers and writers (feed, archive, landed
  lines, keyword lists, report and topic sinks).
* ``operators`` - DataFrame-to-DataFrame building blocks.
* ``plans``     - end-to-end batch queries over a folder of tables.
* ``streaming`` - the streaming jobs and their runner.
"""

__version__ = "0.1.0"
