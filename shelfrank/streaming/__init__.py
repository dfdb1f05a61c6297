"""Structured Streaming jobs over a landing folder of shelf-log files.

Every job reads new files as they land, keeps its progress in a checkpoint folder,
and can be stopped and restarted at any point without losing or repeating rows:

* append-only outputs use Spark's file sink, whose commit log makes them exactly once;
* outputs written from ``foreachBatch`` go to a folder named by the batch id (or a
  table version named by it), so a batch replayed after a failure overwrites its
  own earlier attempt instead of adding to it.
"""
