"""Write a dataset's raw, clean and result layers as Parquet directories under one root."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiermill.operators.counting import RowCounter
from tiermill.operators.layout import union_all
from tiermill.session import run_concurrently
from tiermill.sources.tables import overwrite

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerWriter:
    """Writes each layer and reads it back, so the next layer's lineage starts from storage.

    Every write overwrites the whole table, so reruns are idempotent, even after an interruption.
    """

    root: str

    def write_raw(self, name: str, df: DataFrame) -> DataFrame:
        """Write source data unchanged, so that a slow input format is parsed only once."""
        return overwrite(df, f"{self.root}/raw/{name}")

    def write_clean(
        self,
        name: str,
        raw: DataFrame | RowCounter,
        clean_df: DataFrame,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``clean_df`` and log the raw, kept and discarded row counts.

        If the source is expensive to rescan, pass a ``RowCounter`` as ``raw`` to count its rows
        while ``clean_df`` is computed.
        """
        written_df = overwrite(clean_df, f"{self.root}/clean/{name}", partition_by)
        raw_count, clean_count = run_concurrently(
            clean_df.sparkSession, lambda df: df.count(), [raw, written_df]
        )
        log.info(
            "%s: %d raw rows, %d kept, %d discarded",
            name,
            raw_count,
            clean_count,
            raw_count - clean_count,
        )
        return written_df

    def write_results(self, results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write each small, aggregated result as a single file under its name."""

        # ``coalesce(1)`` would also collapse the final aggregation into the single write task.
        def write_result(name: str) -> DataFrame:
            return overwrite(
                results[name].repartition(1), f"{self.root}/results/{name}"
            )

        spark = next(iter(results.values())).sparkSession
        return dict(zip(results, run_concurrently(spark, write_result, results)))


def union_reports(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results into one report, with each result's name in ``analysis``.

    Each result's first column is cast to string as ``group_key``; missing columns are null.
    """
    labelled_dfs = [
        df.select(
            F.lit(name).alias("analysis"),
            F.col(df.columns[0]).cast("string").alias("group_key"),
            *df.columns[1:],
        )
        for name, df in results.items()
    ]
    return union_all(labelled_dfs)
