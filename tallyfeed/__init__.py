"""tallyfeed: keyed batch and stream analytics on Spark DataFrames.

The library turns landed feeds (event lines, trip, visit, purchase and staff
records, text files, JSON messages, integers, points) into typed tables and
runs the keyed jobs over them: joins, grouped and running aggregates, top-1
rankings, tumbling, sliding, session and count windows, watermark lateness,
keyed buffer-and-flush state, exclusion against a broadcast list, bounded
iteration, and exactly-once file and table sinks.

Every operator is a plain ``DataFrame -> DataFrame`` function; order-sensitive
operators take an explicit order column because DataFrames carry no order.
"""

__version__ = "0.1.0"
