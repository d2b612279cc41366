"""triagekit: help-desk ticket analytics on Apache Spark.

The library classifies support tickets with a TF-IDF + logistic-regression
model, retrieves the closest knowledge-base sections by exact cosine search,
keeps a versioned ticket table of predictions and human reviews, validates and
versions labelled datasets, and turns reviews back into training data.

Layout:

* ``functions``  column expressions (text, markdown, vectors, display)
* ``sources``    table loading, CSV exports, Markdown articles, versioned stores
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read tables from a folder
* ``streaming``  Structured Streaming jobs over arriving requests and reviews
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
