"""salesmart: a Spark-native load of retail order data.

Order headers, order lines and monthly category targets arrive as comma-separated
text files. salesmart reads them line by line, sets malformed lines aside with a
reason, joins the rest into one sales fact table, compares sales with targets and
reports on the result. The same DataFrame transformations serve a batch load that
replaces the fact table and a Structured Streaming load that appends to it.
"""

__version__ = "0.1.0"
