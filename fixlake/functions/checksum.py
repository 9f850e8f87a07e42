"""FIX checksum (tag 10) calculation, the only decoding step that runs outside the JVM.

Spark has no built-in for summing bytes, and aggregating them in SQL is about 15 times slower than
one NumPy pass over an Arrow batch. Since the bytes are already in Arrow, the frame pattern is
matched there too, in a fifth of the time that RLIKE takes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from fixlake.functions.wire import FRAMED_PATTERN


@arrow_udf(StringType())
def framed_checksum(texts: pa.Array, covered_sizes: pa.Array) -> pa.Array:
    """Sum each text's first ``covered_sizes`` bytes mod 256, as three digits; null if unframed."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, byte_buffer = texts.buffers()
    starts = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts)]
    ends = starts + covered_sizes.fill_null(0).to_numpy()
    padded = np.append(np.frombuffer(byte_buffer or b"", np.uint8), np.uint8(0))
    # uint8 sums wrap around at 256, which gives the checksum's modulo.
    sums = np.add.reduceat(
        padded, np.column_stack([starts, ends]).ravel(), dtype=np.uint8
    )[::2]
    checksums = pc.ascii_lpad(pa.array(sums).cast(pa.string()), 3, "0")
    return pc.if_else(pc.match_substring_regex(texts, FRAMED_PATTERN), checksums, None)
