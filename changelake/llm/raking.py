"""Iterative proportional fitting (Deming and Stephan, 1940), with sampling probabilities of at most 1.

A cell has ``n_tokens`` and lies in one stratum of each margin. Its probability is the product of its
strata's factors. A sweep scales the factors of each margin in turn, so that its strata meet their targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from changelake.frames import create_small_dataframe
from changelake.llm.execution import join_lookup, fits_broadcast
from changelake.scratch import materialize

# Targets that contradict each other would drive the factors apart without end.
MAX_FACTOR = 1e6


@dataclass(frozen=True)
class Raking:
    """Sweeps until every stratum is within a share ``tolerance`` of its target, or ``max_sweeps`` times."""

    tolerance: float = 1e-6
    max_sweeps: int = 2000

    def factors(
        self, cells: DataFrame, margins: Mapping[str, DataFrame]
    ) -> list[DataFrame]:
        """For each margin, a table of every ``stratum`` with its fitted ``factor``.

        ``margins`` maps a column of the stored ``cells`` to a table of each ``stratum``, its ``target`` and the
        ``factor`` to start from. Cells that are small enough to broadcast are raked in memory, which spares
        the jobs of each sweep. Any others are raked by joins, with the same result.
        """
        return (
            self._in_memory(cells, margins)
            if fits_broadcast(cells)
            else self._by_joins(cells, margins)
        )

    def _in_memory(
        self, cells: DataFrame, margins: Mapping[str, DataFrame]
    ) -> list[DataFrame]:
        table, strata = cells.toArrow(), [
            margin.toArrow() for margin in margins.values()
        ]
        table = table.sort_by([(name, "ascending") for name in margins])
        places = [
            pc.index_in(table[name], own["stratum"]).to_numpy()
            for name, own in zip(margins, strata)
        ]
        tokens = table["n_tokens"].to_numpy()
        factors = [own["factor"].to_numpy().copy() for own in strata]
        targets = [own["target"].to_numpy() for own in strata]
        for _ in range(self.max_sweeps):
            is_settled = True
            for own, factor, target in zip(places, factors, targets, strict=True):
                probabilities = np.minimum(
                    prod(each[at] for each, at in zip(factors, places, strict=True)), 1
                )
                expected = np.bincount(own, tokens * probabilities, len(target))
                is_settled &= np.allclose(expected, target, rtol=self.tolerance, atol=0)
                correction = np.divide(
                    target, expected, out=np.ones(len(target)), where=expected > 0
                )
                np.minimum(factor * correction, MAX_FACTOR, out=factor)
            if is_settled:
                break
        fitted = (
            list(zip(own["stratum"].to_pylist(), factor.tolist()))
            for own, factor in zip(strata, factors)
        )
        return [
            create_small_dataframe(
                cells.sparkSession, rows, "stratum string, factor double"
            )
            for rows in fitted
        ]

    def _by_joins(
        self, cells: DataFrame, margins: Mapping[str, DataFrame]
    ) -> list[DataFrame]:
        strata = {name: materialize(margin) for name, margin in margins.items()}

        def with_factor(rows: DataFrame, name: str) -> DataFrame:
            factors = (
                strata[name].select("stratum", "factor").toDF(name, f"{name}_factor")
            )
            return materialize(join_lookup(rows.drop(f"{name}_factor"), factors, name))

        probability = least(prod(col(f"{name}_factor") for name in margins), lit(1.0))
        tokens = F.sum(col("n_tokens") * probability).alias("expected")
        factor = least(
            expr("factor * coalesce(try_divide(target, expected), 1)"), lit(MAX_FACTOR)
        )
        is_off = F.abs(col("expected") - col("target")) > self.tolerance * col("target")
        for name in margins:
            cells = with_factor(cells, name)
        for _ in range(self.max_sweeps):
            is_settled = True
            for name in margins:
                expected = cells.groupBy(col(name).alias("stratum")).agg(tokens)
                measured = strata[name].drop("expected").join(expected, "stratum")
                strata[name] = materialize(measured.withColumn("factor", factor))
                is_settled = is_settled and strata[name].where(is_off).isEmpty()
                cells = with_factor(cells, name)
            if is_settled:
                break
        return [own.select("stratum", "factor") for own in strata.values()]
