"""Column expressions for file and partition directory names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SAFE_PARTITION_NAME_PATTERN = r"\A[a-z][a-z0-9_-]{0,63}\z"


def source_file_date() -> Column:
    """Return the first ten characters of ``source_file``, which by convention are its date."""
    return F.substring("source_file", 1, 10)


def safe_partition_name(text: Column) -> Column:
    """Encode ``text`` as a partition directory name that is valid and unique on any file system.

    Simple lowercase names are unchanged. Other values become a readable prefix plus a hash of the
    full text, because they may not round-trip: an empty string reads back as null, ``007`` as 7,
    long values exceed length limits, and some file systems ignore case or mangle non-ASCII names.
    """
    prefix = F.substring(F.regexp_replace(text, "[^A-Za-z0-9-]+", "_"), 1, 24)
    digest = F.substring(F.sha2(text, 256), 1, 32)
    encoded = F.concat(prefix, F.lit("~"), digest)
    return F.when(text.rlike(_SAFE_PARTITION_NAME_PATTERN), text).otherwise(encoded)
