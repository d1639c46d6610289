"""Text-corpus preparation on Spark: quality, secrets, archives, tokens, duplicates, packing, toxicity.

Each module holds one operator with a DataFrame interface; ``jobs.py`` applies them to the tables of
a data folder. Nothing else in the package imports this subpackage.
"""
