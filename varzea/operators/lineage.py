"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from varzea.sources.workspace import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used before a job overwrites data it has read, and to fix partition contents
    that later steps number or count. A lost executor cannot lose the result,
    because it lives on shared storage rather than in executor memory or disk.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
