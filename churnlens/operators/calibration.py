"""Which probability a score really stands for: isotonic regression of outcomes on scores.

The fitted function never falls as the score rises and is closest to the
outcomes in squares. It is found by pooling: neighbouring scores whose churn
rates fall are put together until none does. Pooling may go in any order, so
each task first pools its own range of scores. What is left, few blocks even of
very many scores, is pooled per model.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import checkpoint_dir


def pool(blocks: Iterable[tuple[int, int]]) -> list[list[int]]:
    """[rows, churners, blocks put together] with rising churn rates from (rows, churners) in order of the score."""
    pooled: list[list[int]] = []
    for rows, churners in blocks:
        new = [rows, churners, 1]
        # Products of whole numbers compare the rates exactly.
        while pooled and pooled[-1][1] * new[0] >= new[1] * pooled[-1][0]:
            new = [a + b for a, b in zip(pooled.pop(), new)]
        pooled.append(new)
    return pooled


def _pool_ranges(group: str, score: str):
    """Adds to sorted scores the first score of the block that they are pooled into within their task."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby(group, sort=False, dropna=False):
                sizes = [block[2] for block in pool(zip(rows["rows"].tolist(), rows["churners"].tolist()))]
                starts = pd.Series(sizes).cumsum().shift(fill_value=0)
                yield rows.assign(_block=rows[score].to_numpy()[starts.repeat(sizes)])
    return run


def calibrate(results: DataFrame, group: str = "model_version", score: str = "churn_score", outcome: str = "churned") -> DataFrame:
    """(group, score, rows, churners, calibrated_probability) for every distinct score of each group.

    ``outcome`` is 0 or 1; rows without a score or an outcome are left out,
    repeated rows count each time.
    """
    checkpoint_dir(results.sparkSession)
    known = results.where(F.col(score).isNotNull() & F.col(outcome).isNotNull())
    counts = known.groupBy(group, score).agg(F.count(F.lit(1)).alias("rows"), F.sum(outcome).cast("long").alias("churners"))
    kinds = {f.name: f.dataType.simpleString() for f in counts.schema.fields}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    # Stored, because the blocks depend on how the scores are dealt to tasks.
    scores = counts.repartitionByRange(group, score).sortWithinPartitions(group, score).mapInPandas(
        _pool_ranges(group, score), f"{schema}, _block {kinds[score]}").checkpoint()

    def pool_group(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("_block")
        pooled = pool(zip(blocks["rows"].tolist(), blocks["churners"].tolist()))
        rates = [churners / rows for rows, churners, size in pooled for _ in range(size)]
        return blocks[[group, "_block"]].assign(calibrated_probability=rates)

    blocks = scores.groupBy(group, "_block").agg(F.sum("rows").alias("rows"), F.sum("churners").alias("churners"))
    rates = blocks.groupBy(group).applyInPandas(pool_group, f"`{group}` {kinds[group]}, _block {kinds[score]}, calibrated_probability double")
    return scores.join(rates, [group, "_block"]).select(group, score, "rows", "churners", "calibrated_probability")
