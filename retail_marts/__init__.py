"""Retail data marts on Spark: from raw order, product and customer files to sales reports."""
