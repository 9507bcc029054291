"""Document lengths in flat token files, found by scanning for the end-of-document id.

Such files hold nothing but token ids, with one id after every document, and no index. They are read in
blocks by many tasks; a block only knows where documents end in it. A prefix scan over the blocks of a
file then tells each block where the document that reaches into it began, and how many ended before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4_000_000


def _scan(separator: int, dtype: str):
    width = np.dtype(dtype).itemsize

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first, n in zip(*(batch.column(c).to_pylist() for c in ("path", "first", "n"))):
                store, inside = FileSystem.from_uri(path)
                with store.open_input_file(inside) as f:
                    ids = np.frombuffer(f.read_at(n * width, first * width), dtype=dtype)
                ends = np.flatnonzero(ids == separator) + first
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first]), pa.array([first + n]), pa.array([ends.tolist()], pa.list_(pa.int64()))],
                                                 names=["path", "first", "stop", "ends"])

    return run


def document_token_counts(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``path, document, first_token, n_tokens`` for every document in the folder's files.

    Documents are numbered from 0 in each file; the separator does not count. Two separators in a row
    enclose an empty document. Ids after a file's last separator are a document too. Bytes that do not
    fill a whole id at a file's end are ignored.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("size")).where("size > 0")
    first = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_tokens).cast("long")))
    blocks = files.select("path", "size", first.alias("first")).withColumn("n", F.least(F.lit(block_tokens), F.col("size") - F.col("first")))
    scanned = (blocks.repartition("path", "first").select("path", "first", "n")
               .mapInArrow(_scan(separator, dtype), "path string, first long, stop long, ends array<long>"))
    before = Window.partitionBy("path").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("path").orderBy("first")
    stitched = scanned.select(
        "path", "stop", "ends", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("done"), F.lead("first").over(after).isNull().alias("last"))
    # what follows the last separator of a file ends with the file
    rest = F.col("last") & (F.coalesce(F.array_max("ends"), F.col("open")) < F.col("stop") - 1)
    ends = F.when(rest, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    each = stitched.select("path", "done", F.concat(F.array("open"), ends).alias("ends"))
    each = each.select("path", "done", "ends", F.posexplode(F.slice("ends", F.lit(2), F.size("ends") - 1)).alias("i", "end"))
    start = F.element_at("ends", F.col("i") + 1) + 1
    return each.select("path", (F.col("done") + F.col("i")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"))
