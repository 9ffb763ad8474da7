"""vitalwash: Spark-native cleaning of wearable-sensor readings.

The package turns hourly JSON message feeds and history exports of wearable
readings into typed, validated, outlier-capped and gap-filled readings, in
batch and in Structured Streaming alike.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans the whole job and the statistics never leave the cluster.

Layout:

* ``functions``  column expressions (lenient number/date parsing, event hour)
* ``sources``    readers and writers (feed, history, CSV lines, connectors)
* ``operators``  decoding, typing, quality filters, statistics, cleaning,
                 ordering, packing, feed and store audits
* ``plans``      end-to-end jobs that read the tables and return results
* ``streaming``  the micro-batch cleaner and the typed-readings stream
"""

__version__ = "0.1.0"
