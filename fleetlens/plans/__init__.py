"""Reports: lazy DataFrame plans over the three input tables.

Each report is a function ``DataFrame -> DataFrame``; a matching ``*_job``
function takes ``(spark, source)`` and reads the tables it needs from the
folder ``source`` (one ``<table>.parquet`` per table).
"""
