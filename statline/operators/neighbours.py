"""The nearest rows of other owners, exactly and without comparing all pairs.

Space is cut into cells of a few hundred rows each. A first pass looks at a
row's own cell, which tells how far its neighbours can be at most. A second pass
looks only into the cells within that distance. Rows at one and the same place
are searched for once, however many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statline.session import shared_dir

CELL_ROWS = 400
# Rows that the cells are fitted on, on the driver. More rows only make the cells fuller.
SAMPLE_ROWS = 500_000
# Places whose distances to a cell's rows are in memory at a time.
BLOCK = 256

# One node a row: the dimension and value that part its two halves, and where these are; cells have dimension -1.
Tree = list[tuple[int, float, int, int]]


def fit_cells(places: np.ndarray, size: int) -> Tree:
    """Halve the widest dimension until no cell has more than ``size`` different places."""
    tree: Tree = []

    def grow(rows: np.ndarray) -> int:
        node = len(tree)
        tree.append((-1, 0.0, 0, 0))
        spread = np.ptp(rows, axis=0) if len(rows) > size else np.zeros(1)
        if spread.max() > 0:
            along = int(spread.argmax())
            values = rows[:, along]
            middle = float(np.median(values))
            if middle == values.max():
                middle = float(values[values < middle].max())
            low = values <= middle
            tree[node] = (along, middle, grow(rows[low]), grow(rows[~low]))
        return node

    grow(places)
    return tree


def cells_within(tree: Tree, places: np.ndarray, radius: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each cell with the positions of the places that have it within their radius."""
    open_nodes = [(0, np.arange(len(places)))]
    while open_nodes:
        node, rows = open_nodes.pop()
        along, middle, low, high = tree[node]
        if along < 0:
            yield node, rows
            continue
        values, reach = places[rows, along], radius[rows]
        halves = ((low, rows[values - reach <= middle]), (high, rows[values + reach > middle]))
        open_nodes += [half for half in halves if len(half[1])]


def enough(owners: list[int], k: int) -> int | None:
    """How many of the rows, nearest first, hold ``k`` rows of others, whichever owner asks; None if all don't."""
    times, most = Counter(), 0
    for n, owner in enumerate(owners, 1):
        times[owner] += 1
        most = max(most, times[owner])
        if n - most >= k:
            return n
    return None


def search(asked: np.ndarray, places: np.ndarray, owners: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, bool]]:
    """For each place asked for: its position, the nearest rows, their distances, and whether they are enough."""
    for first in range(0, len(asked), BLOCK):
        block = asked[first : first + BLOCK]
        distances = np.sqrt(sum((block[:, None, d] - places[None, :, d]) ** 2 for d in range(places.shape[1])))
        for row, order in enumerate(np.argsort(distances, axis=1, kind="stable")):
            n = enough(owners[order].tolist(), k)
            yield first + row, order[:n], distances[row, order[:n]], n is not None


def nearest_of_others(rows: DataFrame, owner: str, item: str, features: list[str], k: int) -> DataFrame:
    """The ``k`` nearest rows of other owners for each row, or all if there are fewer.

    ``owner`` and ``item`` together name a row, ``features`` are doubles without
    null or NaN. Returns owner, item, rank from 1, similar_owner, similar_item
    and the Euclidean distance. Ties are in any order; a null owner is one of its own.
    """
    shared_dir(rows.sparkSession)
    rows = rows.select(owner, item, *features).checkpoint()
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    place_type = ", ".join(f"{f} double" for f in features)

    # Of rows at one place, the first k and the last k by owner hold k of others for everybody.
    ends = []
    for order in ((F.asc(owner), F.asc(item)), (F.desc(owner), F.desc(item))):
        ranked = rows.withColumn("_n", F.row_number().over(Window.partitionBy(*features).orderBy(*order)))
        ends.append(ranked.where(F.col("_n") <= k).drop("_n"))
    kept = ends[0].union(ends[1]).distinct().checkpoint()

    share = min(1.0, SAMPLE_ROWS / max(kept.count(), 1))
    sample = kept.select(*features).sample(share, seed=1) if share < 1 else kept.select(*features)
    tree = fit_cells(sample.toPandas().to_numpy(float).reshape(-1, len(features)), max(int(CELL_ROWS * share), 8))
    shared = rows.sparkSession.sparkContext.broadcast(tree)

    def with_cells(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            radius = part["_radius"].to_numpy(float) if "_radius" in part else np.zeros(len(part))
            for cell, found in cells_within(shared.value, part[features].to_numpy(float), radius):
                yield part.iloc[found].assign(_cell=cell)

    def bound(cell: pd.DataFrame) -> pd.DataFrame:
        places = cell[features].to_numpy(float)
        asked = np.unique(places, axis=0)
        radius = [far[-1] if whole else np.inf for _, _, far, whole in search(asked, places, pd.factorize(cell[owner])[0], k)]
        return pd.DataFrame(asked, columns=features).assign(_radius=radius)

    def look(asked: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        found = list(search(asked[features].to_numpy(float), cell[features].to_numpy(float), pd.factorize(cell[owner])[0], k))
        at = np.concatenate([np.full(len(near), q) for q, near, _, _ in found] or [np.zeros(0, int)])
        near = np.concatenate([near for _, near, _, _ in found] or [np.zeros(0, int)])
        out = asked[features].iloc[at].reset_index(drop=True)
        out["_owner"], out["_item"] = cell[owner].to_numpy()[near], cell[item].to_numpy()[near]
        return out.assign(distance=np.concatenate([far for _, _, far, _ in found] or [np.zeros(0)]))

    celled = kept.mapInPandas(with_cells, f"{owner} {types[owner]}, {item} {types[item]}, {place_type}, _cell int")
    asked = celled.groupBy("_cell").applyInPandas(bound, f"{place_type}, _radius double")
    asked = asked.mapInPandas(with_cells, f"{place_type}, _radius double, _cell int")
    near = asked.groupBy("_cell").cogroup(celled.groupBy("_cell")).applyInPandas(
        look, f"{place_type}, _owner {types[owner]}, _item {types[item]}, distance double"
    )
    by_distance = Window.partitionBy(owner, item).orderBy("distance", "_owner", "_item")
    return (
        rows.join(near, features)
        .where(~F.col(owner).eqNullSafe(F.col("_owner")))
        .withColumn("rank", F.row_number().over(by_distance).cast("long"))
        .where(F.col("rank") <= k)
        .select(owner, item, "rank", F.col("_owner").alias("similar_owner"), F.col("_item").alias("similar_item"), "distance")
    )
