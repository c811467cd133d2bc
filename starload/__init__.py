"""starload: a PySpark warehouse for retail order lines.

It reads dirty order feeds (tables of raw lines or CSV exports), cleans, types
and deduplicates them, logs rejected lines with a reason, merges each delivery
batch into a star schema of customer, product and date dimensions around an
order-line fact, checks the warehouse's declared constraints and reports on
sales, profit, customers, products and geography.
"""

__version__ = "0.1.0"
