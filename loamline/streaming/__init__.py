"""Structured Streaming jobs over a folder of sensor reading files.

The jobs accept arbitrarily late data, so none uses a watermark. Small state is kept in Spark's
state store. State that grows with history, such as previously seen reading keys, is kept in
date-partitioned tables, and each micro-batch reads only the partitions it affects.
"""
