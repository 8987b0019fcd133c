"""Spark-native analytics for transfer-message streams and the graphs they form.

The package is organised the way a Spark job is written:

* ``functions`` - column expressions (decoding, strict number parsing, vertex ids,
  tokenizing) that stay inside whole-stage code generation.
* ``sources`` - readers and writers for message topics, landing folders and tables.
* ``operators`` - DataFrame-to-DataFrame transforms: parsing, graph measures and
  algorithms, keyed totals, word counts, moving averages, sketches, learned scores.
* ``streaming`` - Structured Streaming jobs built from the same transforms.
* ``plans`` - ready-made jobs that read a folder of tables and return a result.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
