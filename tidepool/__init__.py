"""tidepool: click-stream, word-count, recommendation, wide-column and job-log
analytics written as Spark DataFrame / SQL / Structured Streaming jobs.

Sub-packages:

* ``sources``   - readers for the raw inputs (message-log dumps, text files,
                  CSV folders, cell tables) as batch or streaming DataFrames.
* ``functions`` - column-expression builders (JSON click decoding, the
                  single-space tokenizer, UTF-8 / row-key byte codecs).
* ``operators`` - DataFrame -> DataFrame transforms (aggregations, windows,
                  rating preparation, factorization, cell versioning, sketches).
* ``sinks``     - topic writers, append-only counter and snapshot stores
                  that are idempotent per batch id, an optional Redis writer.
* ``streaming`` - streaming job builders and runners (drain, stop-and-restart
                  stints, state partitions chosen at first start).
* ``plans``     - whole jobs: each takes ``(spark, data_dir)`` and returns the
                  job's result as a DataFrame (``python -m tidepool list``).
"""

__version__ = "0.1.0"
