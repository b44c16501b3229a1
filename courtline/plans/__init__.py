"""Whole jobs over a folder of landed tables.

Every function here takes ``(spark, data_dir)`` (plus optional parameters), reads the
tables it needs from ``data_dir`` and returns a lazy DataFrame; jobs that publish data
also write it below the session's shared folder and return what they wrote.
"""
