"""Files that tasks write to and read from storage shared by all executors."""

from __future__ import annotations

import os
import re
import uuid

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def open_storage(path: str):
    """``(filesystem, path)`` of a local path or a URI that pyarrow knows (file, hdfs, s3, gs, abfs)."""
    from pyarrow import fs

    local = re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(os.path.abspath(local) if "://" not in local else local)


def attempt_name(suffix: str) -> str:
    """A file name no other task attempt uses, so a repeated or speculative attempt harms nothing.

    Only names that a successful task returns are ever read.
    """
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}{suffix}"


#: Partitions for work items at most; beyond that a task takes several.
MAX_PARTITIONS = 10_000


def dealt_out(rows: DataFrame, *order: str) -> DataFrame:
    """Give every row of a table of work items, unique in ``order``, a partition of its own, as far as MAX_PARTITIONS go."""
    return rows.repartitionByRange(min(MAX_PARTITIONS, max(1, rows.count())), *[F.col(c) for c in order])
