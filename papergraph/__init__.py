"""papergraph: scholarly-paper metadata to a queryable property graph, on Spark.

The package cleans a raw metadata dump, normalises it into papers, authors,
categories and TF-IDF concepts, exports node and edge tables for a graph bulk
import, and answers graph questions (lookups, PageRank, coauthorship) directly
on Spark. Every operator is a function from DataFrames to DataFrames; the
caller owns the session and the paths.
"""

__version__ = "0.1.0"
