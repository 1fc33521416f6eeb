"""pluvio: station-observation ELT on Spark.

Feed documents are flattened into a landing table, replicated from change feeds
into bronze, cleaned into silver and summarised into rain marts, with data
checks between the layers. Batch jobs and streams share the same transforms.
"""

__version__ = "0.1.0"
