"""tagpulse: response-time analytics for question-and-answer forums on Spark.

The library turns a log of questions and answers into statistics per tag set
(the sorted set of tags on a question): how fast questions get a first answer,
the chance of an answer within ten minutes over a sliding window, search over
stored tag sets, and alternative tag sets that reach the same answerers.

Layout:

* ``tagpulse.functions`` - column expressions (keys, terms, time formats).
* ``tagpulse.sources`` - readers and writers: post-log text, forum exports,
  vocabulary, and the versioned statistics store.
* ``tagpulse.operators`` - DataFrame-to-DataFrame building blocks.
* ``tagpulse.plans`` - jobs: bootstrap, incremental update, interactive paths,
  and one function per named query taking ``(spark, data_dir)``.
* ``tagpulse.streaming`` - Structured Streaming versions of ingest, publish,
  responses, windowed answer rates and the periodic update.
"""

SLA_MS = 600_000
"""Answer time limit in milliseconds; a latency equal to it is in time."""

DAY_SECONDS = 86_400
"""Length of one daily slot in seconds."""

WINDOW_SLOTS = 2
"""Number of daily slots in the sliding answer-rate window."""
