"""larder: inventory, sales and purchasing analytics for restaurant stock-keeping on Spark.

Operators are functions from DataFrames to DataFrames (``larder.operators``), table access lives in
``larder.sources``, reusable column expressions in ``larder.functions``, multi-step jobs that read a
folder of tables in ``larder.plans`` and Structured Streaming jobs in ``larder.streaming``.
"""

__version__ = "0.1.0"
