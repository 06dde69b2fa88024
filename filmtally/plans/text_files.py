"""The batch job over landed text files instead of line tables."""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmtally import schemas
from filmtally.plans.batch import run_batch
from filmtally.plans.storage import answer_cells
from filmtally.plans.tables import Tables
from filmtally.sources.landed import read_text_lines
from filmtally.sources.store import new_run_dir


class TextTables(Tables):
    """Inputs read from the folders ``rating_lines``, ``movie_lines`` and
    ``user_lines`` of text files below ``data_dir``; genre labels are a table
    there. CR, LF or both end a line, and lines have no number."""

    def _lines(self, name: str, encoding: str | None) -> DataFrame:
        lines = read_text_lines(self.spark, posixpath.join(self.data_dir, name), encoding)
        return lines.withColumn("line_no", F.lit(None).cast("bigint"))

    @cached_property
    def rating_lines(self) -> DataFrame:
        return self._lines("rating_lines", "UTF-8")

    @cached_property
    def movie_lines(self) -> DataFrame:
        return self._lines("movie_lines", None)

    @cached_property
    def user_lines(self) -> DataFrame:
        return self._lines("user_lines", "UTF-8")


def batch_over_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the batch job over text files into an empty store and returns
    every stored table, read back, as text cells."""
    run = new_run_dir(spark, "text-batch")
    result = run_batch(spark, TextTables(spark, folder), posixpath.join(run, "store"), posixpath.join(run, "work"))
    return answer_cells({name: result.store.read(name) for name in schemas.ANSWER_TABLES})
