"""starling: Spark-native analytics for ratings, reviews, check-ins and social graphs.

The library is a set of plain functions over DataFrames:

* ``starling.sources``   -- table schemas, file readers, line parsers and sinks
* ``starling.functions`` -- column expressions (text cleaning, time features, clamps)
* ``starling.operators`` -- reusable DataFrame -> DataFrame operators
* ``starling.plans``     -- end-to-end jobs over the review, check-in and graph tables
* ``starling.streaming`` -- Structured Streaming jobs over the same tables

Every function builds a lazy plan and leaves physical planning to Catalyst;
only model fits, dictionary numbering and graph iterations run jobs early.
"""

__version__ = "0.1.0"
