"""Structured Streaming jobs that keep the warehouse current as files land.

* :func:`cleanse.stream_cleanse` appends cleansed rows of newly delivered files.
* :mod:`snapshots` lands snapshot deliveries with ``foreachBatch`` and applies
  each *complete* snapshot, in order, to a Type 1 or Type 2 table.
"""
