"""edpulse: emergency-department reporting and live-event analytics on Spark.

The package turns raw periodic report extracts and a raw attendance event feed
into cleaned tables, reporting tables and dashboard figures.  Everything is
expressed as Spark DataFrame plans so that Catalyst can push filters and
projections into the scans and Spark can partition the work across a cluster.

Layout:

* ``functions`` - column expressions (label and header normalisation, lenient
  number and date parsing, RAG status, JSON event decoding).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (cleaning,
  reshaping, KPIs, rankings, data-quality profiles, event analytics).
* ``sources`` - reading the raw tables and writing layer tables.
* ``streaming`` - Structured Streaming jobs for the event feed.
* ``plans`` - the named reports and the batch / event refresh jobs, each a
  function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
