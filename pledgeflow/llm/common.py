"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgeflow.plans.workspace import new_run_dir, work_root

#: The characters between words for operators that split on ASCII white space.
ASCII_BLANKS = " \t\n\x0b\f\r"


def unit_hash(*cols: Column | str, seed: int = 0) -> Column:
    """A value in [0, 1) that depends only on the given columns and the seed."""
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint folder, so that a lost executor costs no recomputation."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write the rows as Parquet in a new folder of the job and read them back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(rows: DataFrame, label: str, key: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of every class, chosen by a hash of the key, with their ``weight``.

    ``weight`` is the number of rows of the class that each chosen row stands for. Classes
    with fewer rows are taken whole. The number of classes must be small.
    """
    counts = rows.groupBy(label).count().where(F.col(label).isNotNull())
    return (rows.join(F.broadcast(counts), label)
            .withColumn("weight", F.greatest(F.lit(1.0), F.col("count") / F.lit(float(per_class))))
            .where(unit_hash(key, seed=11) * F.col("weight") < 1.0)
            .drop("count"))


def texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[str]:
    """The texts of an Arrow batch one at a time; NULL reads as the empty text."""
    for value in batch.column(column):
        yield value.as_py() or ""


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """The UTF-8 bytes of each text; NULL reads as the empty text."""
    for value in batch.column(column).cast(pa.binary()):
        yield value.as_py() or b""
