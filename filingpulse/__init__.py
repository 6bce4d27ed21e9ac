"""filingpulse: Spark jobs for monitoring visits to public company filings.

The package turns web access logs of a filings site into:

* per-second traffic baselines (exact 25th, 75th and 95th percentiles of
  daily visit counts for every second of the day),
* running visit counters by company and by second, fed by a live topic,
* all-time and recent top-10 company leaderboards,
* live-versus-normal comparisons for charts.

Layout:

* ``functions``  column expressions (line parsing, labels, record encoding)
* ``sources``    readers and writers (tables, text, zip archives, topic,
                 day-partitioned store, counter store, relational sinks)
* ``operators``  DataFrame -> DataFrame transforms shared by batch and stream
* ``plans``      end-to-end batch jobs built from the pieces above
* ``streaming``  Structured Streaming jobs over the live topic
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
