"""retailstar: retail sales marts built from raw source tables with Spark DataFrames.

The library reads four raw tables (sales, customers, products and competitor price
observations), cleans and deduplicates them into a silver layer, builds a star schema
and three marts on top, checks the published tables against declared data contracts,
and derives report rollups. Every step is a DataFrame function made of built-in Spark
expressions, so the same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
