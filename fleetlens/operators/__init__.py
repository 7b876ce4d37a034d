"""Reusable DataFrame operators that know nothing about buses.

Scaling and scoring, latest-row snapshots, ranks, daily series, text
features and the model operators (trees, k-means, isolation forest,
Holt-Winters) all take a DataFrame and column names.
"""
