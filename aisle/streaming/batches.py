"""Streams of landed files whose micro-batches are saved and merged as they come.

Files land in a folder.  A stream reads new files only and saves a summary of
them in a folder of its own for each micro-batch.  Summaries combine in any
order, so a batch never reads what the stream read before.

Every ten batches are merged into one summary, every ten of those into a larger
one, and so on.  A reader takes the few largest that cover all batches: after a
million batches it opens fifty-four folders at most.  Merged batches stay where they
are, since somebody may be reading them.

Restarts and replays are safe: the checkpoint records which files each batch
read, so a restarted stream continues after the last committed batch, and a
batch that is repeated after a failure overwrites its own folders.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

# How many summaries are merged into one.
MERGE = 10

# Columns of a landed listing page.
PAGE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("source", StringType()),
        StructField("category_key", StringType()),
        StructField("page", IntegerType()),
        StructField("captured_at", TimestampType()),
        StructField("body", StringType()),
    ]
)


def landed_pages(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of landed pages, in micro-batches of at most ``max_files_per_trigger`` files."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _folder(out_dir: str, batches: int, last: int) -> str:
    """The folder of the summary of some consecutive batches, by their number and the last of them."""
    return f"{out_dir.rstrip('/')}/batches={batches}/last={last}"


def save_batches(
    stream: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    combine: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint_dir: str,
    merge: int = MERGE,
) -> None:
    """Process every file landed since the last run, then stop.

    ``summarise`` makes the summary of a micro-batch, and ``combine`` one summary
    of the rows of several.
    """

    def save(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(_folder(out_dir, 1, batch_id))
        size = 1
        while (batch_id + 1) % (size * merge) == 0:
            parts = [_folder(out_dir, size, batch_id - i * size) for i in range(merge)]
            merged = combine(batch.sparkSession.read.parquet(*parts))
            size *= merge
            merged.write.mode("overwrite").parquet(_folder(out_dir, size, batch_id))

    query = (
        stream.writeStream.foreachBatch(save)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def covering(batches: int, merge: int = MERGE) -> list[tuple[int, int]]:
    """Size and last batch of the fewest summaries that cover the first ``batches`` batches."""
    found, size = [], 1
    while batches:
        for _ in range(batches % merge):
            found.append((size, batches * size - 1))
            batches -= 1
        batches //= merge
        size *= merge
    return found


def read_batches(spark: SparkSession, out_dir: str, merge: int = MERGE) -> DataFrame:
    """The summaries that cover all saved batches, for the caller to combine."""
    names = (re.search(r"/batches=(\d+)/last=(\d+)/", f) for f in spark.read.parquet(out_dir).inputFiles())
    saved = {(int(n[1]), int(n[2])) for n in names}
    last = max(last for _, last in saved)
    # The last batch may still wait for its merged summary.
    if not saved.issuperset(covering(last + 1, merge)):
        last -= 1
    return spark.read.parquet(*[_folder(out_dir, *part) for part in covering(last + 1, merge)])
