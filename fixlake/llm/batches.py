"""Pass texts to NumPy and Arrow code in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import ifnull, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fixlake.llm import arrays
from fixlake.llm.workers import map_batches

BATCH_BYTES = 2 * 1024 * 1024
BATCH_ROWS = 2048

_BUFFER_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # Each vectored read thread holds an off-heap buffer the size of a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}

TextFunction = Callable[[pa.Array], Sequence]


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with "" and invalid UTF-8 with U+FFFD.

    By default Spark reads 4,096 texts at a time and sends Python 10,000, and both sides buffer
    several copies. This sets smaller buffers on the session unless they are already configured.
    """
    conf = documents.sparkSession.conf
    for name, value in _BUFFER_SETTINGS.items():
        conf.set(name, conf.get(name, conf.get(f"spark.hadoop.{name}", value)))
    return documents.select(
        "doc_id", make_valid_utf8(ifnull("text", lit(""))).alias("text")
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to fit the byte and row limits. An oversized ``text`` gets its own batch."""
    for batch in batches:
        offsets = arrays.offsets(np.asarray(pc.binary_length(batch["text"])))
        start = 0
        while start < len(batch):
            max_rows = (
                np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(max_rows, 1, BATCH_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def map_texts(
    documents: DataFrame, make_transform: Callable[[], TextFunction], ddl: str
) -> DataFrame:
    """Map each document to its ``doc_id`` and the columns defined by ``ddl``, without a shuffle.

    Each task calls ``make_transform`` once to get a function mapping a text batch to those columns.
    """
    texts = select_texts(documents)
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(ddl)])
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = make_transform()
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *transform(batch["text"])], schema=arrow_schema
            )

    return map_batches(texts, process_partition, schema)
