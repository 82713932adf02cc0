"""rivulet: event analytics on Spark DataFrames and Structured Streaming.

Every public function takes and returns DataFrames (or Columns) so jobs compose
with ``df.transform``.  Order-dependent results take an explicit ``seq`` column
instead of relying on arrival order, because Spark has none.
"""

__version__ = "0.1.0"
