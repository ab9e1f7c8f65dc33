"""Preparing text for training language models on Spark.

Each module is one operator on DataFrames: near-duplicate grouping, likelihood
scoring, source mixing, vector search (graph and exact), chat formatting,
quality classification, token-length statistics, secret scanning and byte-pair
encoding. ``queries`` applies them to a folder of tables.
"""
