"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import string
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from lodgeflow.session import intermediate_folder

TYPES = {"long": (LongType(), pa.int64()), "int": (IntegerType(), pa.int32()), "double": (DoubleType(), pa.float64()),
         "string": (StringType(), pa.string()), "boolean": (BooleanType(), pa.bool_()),
         "binary": (BinaryType(), pa.binary())}


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def free_name(base: str, taken: list[str]) -> str:
    """``base``, led by as many underscores as it takes to differ from the columns in ``taken``."""
    used = {name.lower() for name in taken}
    while base.lower() in used:
        base = "_" + base
    return base


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared checkpoint folder and read it back.

    The copy outlives lost executors, cuts the plan that made it and has a known size, by which
    the planner decides whether to broadcast it.
    """
    spark = df.sparkSession
    path = intermediate_folder(spark, f"tables/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(docs: DataFrame, keep: list[str], text_col: str, added: dict[str, str],
              start: Callable[[], Callable[[str | None], tuple]]) -> DataFrame:
    """The ``keep`` columns plus those in ``added`` (name to type), computed from each row's text.

    ``start`` runs once per task and returns the function from one text to one tuple; texts
    stream through in Arrow batches, so a task holds one batch and what ``start`` keeps.
    """
    sent = keep if text_col in keep else [*keep, text_col]
    at, names = sent.index(text_col), [*keep, *added]
    schema = StructType([docs.schema[c] for c in keep] + [StructField(n, TYPES[t][0]) for n, t in added.items()])
    types = [TYPES[t][1] for t in added.values()]

    def run(batches):
        of_text = start()
        for batch in batches:
            rows = [of_text(value.as_py()) for value in batch.column(at)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * len(types)
            made = [pa.array(c, type=t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *made], names=names)

    return docs.select(*sent).mapInArrow(run, schema)


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
