"""Loaders for the tables in a corpus directory and the associated tokenizer."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partkin.llm.bpe import Vocabulary
from partkin.operators.parallelism import ensure_min_partitions

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{str(self.folder).rstrip('/')}/{name}.parquet")

    @property
    def documents(self) -> DataFrame:
        return ensure_min_partitions(self.table("documents"))

    @property
    def trusted(self) -> DataFrame:
        """The ``doc_id`` of each document labeled as high quality."""
        return self.table("labels").filter(F.col("quality") == 1).select("doc_id")

    @property
    def labeled_urls(self) -> DataFrame:
        """Each page's ``url``, with ``blocked`` set if the same-id document is low quality or toxic."""
        blocked = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")
        labels = self.table("labels").select(F.col("doc_id").alias("page_id"), blocked)
        return self.table("pages").select("page_id", "url").join(labels, "page_id")


def load_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.load(Path(folder or os.environ["TOKENIZER_DIR"]) / RANK_FILE)
