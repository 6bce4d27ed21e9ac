"""Readers and writers: stored tables, text files, zip archives, the live topic,
the day-partitioned visit store, the counter store, the baseline table and
relational sinks."""
