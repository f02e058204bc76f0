"""Principal components of tables too wide for a covariance matrix, by frequent directions.

A sketch of ``size`` rows stands for all rows read so far. New rows are put below it; once there are twice
as many, they are rotated to their principal axes, and every axis loses the energy of the first one beyond
``size``. What was lost in all bounds the error: along no direction is the sketch's energy greater than the
rows', nor smaller by more than the loss. Sketches of parts of a table are merged in the same way, so memory
depends on the width and ``size`` alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab import workspace

#: Sketches that one task merges.
FAN_IN = 16
SKETCH = "part int, width int, axes binary, lost double, energy double"


def sketch_rows(df: DataFrame, column: str, size: int) -> DataFrame:
    """One sketch (part, width, axes, lost, energy) of the array column's rows, all of the same length.

    ``axes`` holds up to ``size`` rows of ``width`` doubles, ``energy`` the sum of all squares. No rows give no sketch.
    """
    def shrunk(rows: np.ndarray) -> tuple[np.ndarray, float]:
        _, s, axes = np.linalg.svd(rows, full_matrices=False)
        cut = float(s[size] ** 2) if len(s) > size else 0.0
        return np.sqrt(np.maximum(s[:size] ** 2 - cut, 0))[:, None] * axes[:size], cut

    def read(batches):
        from pyspark import TaskContext
        kept, lost, energy = None, 0.0, 0.0
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            energy += float((rows ** 2).sum())
            for at in range(0, len(rows), size):
                part = rows[at:at + size]
                kept = part if kept is None else np.vstack([kept, part])
                if len(kept) >= 2 * size:
                    kept, cut = shrunk(kept)
                    lost += cut
        if kept is not None:
            kept, cut = shrunk(kept)
            yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "width": pa.array([kept.shape[1]], pa.int32()),
                                              "axes": [kept.tobytes()], "lost": [lost + cut], "energy": [energy]})

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        parts, width = parts.sort_values("part"), int(parts.width.iloc[0])
        kept, lost = np.zeros((0, width)), parts.lost.sum()
        for axes in parts["axes"]:
            kept, cut = shrunk(np.vstack([kept, np.frombuffer(axes).reshape(-1, width)]))
            lost += cut
        return pd.DataFrame({"part": [parts.part.iloc[0] // FAN_IN], "width": [width], "axes": [kept.tobytes()], "lost": [lost],
                             "energy": [parts.energy.sum()]})

    sketches = workspace.cut_lineage(df.select(column).mapInArrow(read, SKETCH))
    while sketches.count() > 1:
        sketches = workspace.cut_lineage(sketches.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, SKETCH))
    return sketches


def variance_bounds(df: DataFrame, column: str, k: int, size: int | None = None) -> DataFrame:
    """(component, least, most): between which shares of the total variance each of the first ``k`` components lies.

    The column's values are centred. A greater ``size`` (twice ``k`` unless given) brings the bounds closer.
    """
    spark, schema = df.sparkSession, "component int, least double, most double"
    found = sketch_rows(df, column, size or 2 * k).first()
    if found is None or not found["energy"]:
        return spark.createDataFrame([], schema)
    energy = np.linalg.svd(np.frombuffer(found["axes"]).reshape(-1, found["width"]), compute_uv=False) ** 2
    return spark.createDataFrame([(i + 1, float(e / found["energy"]), float((e + found["lost"]) / found["energy"])) for i, e in enumerate(energy[:k])], schema)
