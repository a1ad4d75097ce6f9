"""tidewater: sensor-stream and text analytics as composable Spark DataFrame jobs.

Every operator is a plain ``DataFrame -> DataFrame`` function (or a small job that
starts a Structured Streaming query) so that Catalyst sees the whole plan:

* ``sources``    - readers with explicit schemas (tables, text folders, topics, change feeds)
* ``functions``  - column expressions (token splitting, line parsing, Java string hash, reports)
* ``operators``  - batch operators (windows, watermarks, evictors, triggers, running state,
                   sessions, change-data-capture, counters, sketches)
* ``streaming``  - restartable Structured Streaming jobs and exactly-once sinks
* ``plans``      - the named end-to-end jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
