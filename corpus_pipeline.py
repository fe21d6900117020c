"""Training corpus from raw documents, as a chain of stages.

Each stage takes ``(spark, docs, root)``, works on everything the stage before it
kept, and is written as Parquet before the next one starts. All but the last
return the columns of ``documents``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import exact, jaccard, packing, quality, spans
from riskloom.llm.common import stored
from riskloom.sources.tables import read_table

STAGES = [
    ("quality classifier", quality.drop_low_quality),
    ("exact dedup", exact.drop_exact_duplicates),
    ("n-gram Jaccard join", jaccard.drop_near_duplicates),
    ("substring dedup", spans.drop_repeated_spans),
    ("best-fit packing", packing.packed_token_pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
