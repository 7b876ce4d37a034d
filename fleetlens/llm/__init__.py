"""Preparing text for language-model training.

Each module holds one operator as functions over DataFrames, and a ``*_job(spark, folder)`` function that
applies it to the ``documents``, ``pages`` or ``conversations`` table of a folder.
"""
