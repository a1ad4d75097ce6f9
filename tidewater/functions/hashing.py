"""Java ``String.hashCode`` of a text column, and the partition it names.

The hash runs over UTF-16 code units (a character outside the Basic Multilingual Plane is
two units): ``h = 31 * h + unit`` in 32-bit arithmetic. The partitioner clears the sign
bit (``h & 0x7fffffff``, not ``abs``) and takes it modulo the number of partitions. A null
or empty id hashes to 0.

The expression stays in the JVM: the UTF-16 bytes are cut into 4-hex-digit units and folded
with ``aggregate``, in 64-bit arithmetic reduced modulo 2^32 at each step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(text: Column | str) -> Column:
    """Unsigned 32-bit ``String.hashCode`` of ``text`` as a ``bigint`` in ``[0, 2^32)``."""
    c = F.col(text) if isinstance(text, str) else text
    units = F.regexp_extract_all(F.hex(F.encode(F.coalesce(c, F.lit("")), "UTF-16BE")),
                                 F.lit(".{4}"), 0)
    return F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: (h * 31 + F.conv(u, 16, 10).cast("bigint")) % F.lit(_TWO_32))


def masked_partition(text: Column | str, n: int) -> Column:
    """Partition ``(hashCode & 0x7fffffff) % n`` of a text key, as an ``int``."""
    return ((java_string_hash(text) % F.lit(_TWO_31)) % F.lit(n)).cast("int")
