"""Jobs and analyses, grouped by subject.

Each one is a function ``(spark, source, **options)`` that returns a DataFrame. ``source`` is a
folder of extracts or a :class:`cubeloom.Cube`. A job that stores tables takes a ``target`` folder,
or a ``schema`` and ``location``, and otherwise writes under ``spark.checkpoint.dir``.
"""
