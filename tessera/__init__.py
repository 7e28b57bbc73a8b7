"""tessera: Spark-native text, set and tile-similarity analytics.

Subpackages:

* ``functions`` - Column expressions (text cleaning, hashes, raster arithmetic).
* ``sources``   - readers for line tables, blog folders, tagged sets and scene archives.
* ``operators`` - DataFrame-to-DataFrame building blocks (counts, set algebra,
  mentions, tiles, LSH, SVD, distances, a generic keyed map-reduce).
* ``plans``     - whole jobs from input folders to result DataFrames.
* ``streaming`` - incremental versions of the batch jobs over arriving files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
