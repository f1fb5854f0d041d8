"""postlens: opinion analytics over large tables and streams of short posts.

The package selects posts by topic and language, cleans their text, labels
them with a polarity lexicon, trains and evaluates TF-IDF classifiers and
reports class shares, model metrics and ranked terms.  Every step is a Spark
DataFrame transformation (built-in SQL functions, MLlib or Structured
Streaming), so the same code runs on a laptop and on a large cluster.

Layout:

- ``sources``: table schemas, readers and writers, model persistence and the
  shared work folder.
- ``functions``: ``Column -> Column`` text and scoring expressions.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: end-to-end jobs that read a folder of tables.
- ``streaming``: incremental versions of the jobs on a stream of posts.
"""

__version__ = "0.1.0"
