"""moodlens: sentiment analytics for large collections of short texts on Spark.

Main entry points:

* ``moodlens.plans.jobs``: whole jobs over a warehouse folder, each a function
  of ``(spark, folder)`` returning a DataFrame (counts, reports, models).
* ``moodlens.sources``: loading word lists, frequency files, capture folders,
  and writing count lines and versioned tables.
* ``moodlens.operators``: DataFrame-to-DataFrame building blocks: tokens and
  hits, scores and labelling rules, training, regions, counts, reports,
  sketches and batch upserts.
* ``moodlens.streaming.jobs``: the same counting, training and keyword jobs
  as Structured Streaming queries.
"""
