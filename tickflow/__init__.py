"""tickflow: market-tick analytics on Spark DataFrames and Structured Streaming.

Ticks are open/high/low/close/volume records keyed by an instrument symbol.
The library decodes them from Kafka-shaped JSON messages or landed nested
files, validates and quarantines bad input, and computes per-symbol moving
averages, average gain/loss and traded volume over sliding and tumbling
windows on event time or arrival time, as batch jobs over tables or as
checkpointed streaming queries.
"""

__version__ = "0.1.0"
