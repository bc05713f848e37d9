"""Construction cost analytics on Spark.

Rate catalogs, TF-IDF text features and a regression forest for unit rates,
bulk pricing of bills of quantities with a confidence score per line, and
capped budget fitting of priced bills, all as DataFrame jobs.
"""

__version__ = "0.1.0"
