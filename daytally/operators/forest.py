"""Bagged regression trees for forests whose deep trees hold very many small nodes.

Inputs are cut into at most BINS ranges.  While a node holds more than ``share`` sampled rows,
its split comes from histograms that all tasks add up.  Below that, a node's rows are brought
together and its subtree is grown in one task, so thousands of small nodes cost no shuffles.

A row's number of draws for a tree follows from a hash of the row, so equal rows give equal
forests however they are arranged.  Trees stay in a table and never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.session import stage

BINS = 32
#: Sampled rows of a node whose subtree one task grows.
SHARE = 1_000_000
#: Rows, those with the smallest hashes, whose values say where inputs may be cut.  All rows are learned from.
CANDIDATES = 10_000
#: Parts of a Poisson distribution of mean 1, for the number of times a row is drawn.
DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
#: Fields of a node: input (-1 in leaves), last bin that goes left, left child, mean.
NODE = np.dtype([("input", "<i2"), ("bin", "u1"), ("left", "<i4"), ("mean", "<f8")])


def draws(rows: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often each hashed row is drawn for a tree."""
    mixed = rows.view(np.uint64) ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    for step in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(step)
    return np.searchsorted(DRAWS, (mixed >> np.uint64(11)) / float(1 << 53), side="right").astype(np.uint8)


def running_totals(table: np.ndarray) -> np.ndarray:
    """Totals down the columns, which may overwrite the table.  For wide tables, adding whole
    rows is several times faster than ``cumsum``."""
    if table.shape[1] < 200:
        return table.cumsum(0)
    for before, row in pairwise(table):
        row += before
    return table


def explained(count: np.ndarray, total: np.ndarray, least: int) -> np.ndarray:
    """For cuts after each bin but the last of one input (rows) in each node (columns): how much
    of the squared error it explains.  Cuts that leave fewer than ``least`` rows on a side get
    NaN or a number far below zero."""
    left, low = running_totals(count), running_totals(total)
    rows, whole = left[-1], low[-1]
    left, low = left[:-1], low[:-1]
    right, high = rows - left, whole - low
    with np.errstate(divide="ignore", invalid="ignore"):
        low *= low
        low /= left
        high *= high
        high /= right
        low += high
        low -= whole**2 / rows
    low -= (np.minimum(left, right, out=left) < least) * 1e300
    return low


def grow(bins: np.ndarray, target: np.ndarray, times: np.ndarray, depth: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a tree, level by level, and the squared error that each input explains."""
    inputs = bins.shape[1]
    levels, gains, node, size, nodes = [], np.zeros(inputs), np.zeros(len(bins), np.int64), 1, 1
    weighted = times * target
    # Histograms are only as wide as an input has bins: many inputs are yes or no.
    widths = [(i, width) for i, width in enumerate((bins.max(0).astype(int) + 1).tolist()) if width > 1]
    row = np.dtype((np.void, inputs))  # rows are picked as a whole, which is faster than byte by byte
    bins = np.ascontiguousarray(bins)
    for level in range(depth + 1):
        count, total = np.bincount(node, times, size), np.bincount(node, weighted, size)
        found = np.zeros(size, NODE)
        found["input"], found["mean"] = -1, total / count
        levels.append(found)
        used = np.flatnonzero(count >= 2 * least) if level < depth else []
        if not len(used):
            break
        short = np.full(size, -1)
        short[used] = np.arange(len(used))
        short = short[node]
        if len(used) < size:
            wide = np.flatnonzero(short >= 0)
            bins, times, weighted, short = bins.view(row).take(wide, 0).view(np.uint8), times[wide], weighted[wide], short[wide]
        best, column, last = np.full(len(used), 1e-9), np.full(len(used), -1), np.zeros(len(used), int)
        first_cells = {width: short * width for _, width in widths}
        cell = np.empty_like(short)
        for i, width in widths:
            np.add(first_cells[width], bins[:, i], out=cell)
            gain = explained(*(np.ascontiguousarray(np.bincount(cell, w, len(used) * width).reshape(-1, width).T) for w in (times, weighted)), least)
            top = np.fmax.reduce(gain, 0)
            better = np.flatnonzero(top > best)
            if len(better):
                best[better], column[better], last[better] = top[better], i, (gain[:, better] == top[better]).argmax(0)
        split = column >= 0
        np.add.at(gains, column[split], best[split])
        child = np.where(split, nodes + 2 * (np.cumsum(split) - 1), 0)
        found["input"][used], found["bin"][used], found["left"][used] = column, last, child
        stay = np.flatnonzero(split[short])
        bins, times, weighted, short = bins.view(row).take(stay, 0).view(np.uint8), times[stay], weighted[stay], short[stay]
        node = child[short] - nodes + (bins[np.arange(len(short)), column[short]] > last[short])
        size = 2 * int(split.sum())
        nodes += size
        if not size:
            break
    return np.concatenate(levels), gains


def places(bins: np.ndarray, cuts: list[tuple[int, int, int, float]]) -> np.ndarray:
    """The node each row falls into below the first ``cuts`` (node, input, bin, gain) of a tree;
    the root is 1, and node i has the children 2i and 2i + 1."""
    at = np.ones(len(bins), np.int64)
    for node, column, cut, _ in cuts:
        here = at == node
        at[here] = 2 * node + (bins[here, column] > cut)
    return at


def binned(rows: DataFrame, edges: list[list[float]], *others: str) -> DataFrame:
    """``bins`` (one byte for each input) beside other columns."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = np.stack(batch.pop("x"))
                table = np.stack([np.searchsorted(e, values[:, i]) for i, e in enumerate(edges)], 1).astype(np.uint8)
                yield batch.assign(bins=[r.tobytes() for r in table])
    source = rows.select(*others, vector_to_array("features").alias("x"))
    kinds = ", ".join(f"{c} {source.schema[c].dataType.simpleString()}" for c in others)
    return source.mapInPandas(run, f"{kinds}, bins binary")


def unpacked(column: pd.Series, inputs: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint8).reshape(-1, inputs)


class BaggedForest(Estimator):
    """Fits ``trees`` regression trees, each on as many draws, with replacement, as there are rows."""

    def __init__(self, target: str, trees: int, depth: int, least: int, seed: int, share: int = SHARE):
        super().__init__()
        self.target, self.trees, self.depth, self.least, self.seed, self.share = target, trees, depth, least, seed, share

    def _fit(self, dataset: DataFrame) -> ForestModel:
        trees, depth, least, seed = self.trees, self.depth, self.least, self.seed
        key = F.xxhash64(*(c for c in dataset.columns if c != "features")).alias("key")
        some = dataset.select(key, vector_to_array("features").alias("x")).orderBy("key", "x").limit(CANDIDATES).collect()
        values = np.array([r["x"] for r in some])
        inputs = values.shape[1]
        edges = [np.unique(np.quantile(values[:, i], np.arange(BINS) / BINS, method="lower"))[:BINS - 1].tolist() for i in range(inputs)]
        rows = stage(binned(dataset.select("features", key, F.col(self.target).cast("double").alias("y")), edges, "key", "y"), "forest-rows")
        size, largest = rows.agg(F.count("*"), F.max(F.abs("y"))).first()
        first = self._first_cuts(rows, inputs, size)
        # Means are whole multiples of a unit so small that nothing is lost, and large enough that
        # the values of all trees add up exactly: a sum is then the same in any order.
        unit = 2.0 ** (np.frexp(largest or 1.0)[1] + trees.bit_length() - 52)

        def packed_nodes(tree: int, node: int, bins: np.ndarray, y: np.ndarray, times: np.ndarray) -> pd.DataFrame:
            nodes, gains = grow(bins, y, times.astype(float), depth + 1 - int(node).bit_length(), least)
            nodes["mean"] = np.rint(nodes["mean"] / unit) * unit
            return pd.DataFrame({"tree": tree, "node": node, "nodes": [nodes.tobytes()], "gains": [gains]})

        def unpacked_parts(parts: pd.DataFrame, *others: tuple[str, type]) -> list[np.ndarray]:
            """Rows in the order of their keys, so that sums don't depend on how rows arrive."""
            keys, *values = (np.frombuffer(b"".join(parts[c]), t) for c, t in (("keys", np.int64), ("y", np.float64), *others))
            order = np.argsort(keys)
            return [unpacked(parts["bins"], inputs)[order], keys[order], *(v[order] for v in values)]

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                bins, y, keys = unpacked(batch["bins"], inputs), batch["y"].to_numpy(), batch["key"].to_numpy()
                for tree in range(trees):
                    times = draws(keys, tree, seed)
                    node = np.where(times > 0, places(bins, first.get(tree, [])), 0)
                    yield pd.DataFrame([(tree, n, bins[node == n].tobytes(), y[node == n].tobytes(), times[node == n].tobytes(),
                                         keys[node == n].tobytes()) for n in np.unique(node[node > 0]).tolist()],
                                       columns=["tree", "node", "bins", "y", "times", "keys"])

        def subtree(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
            bins, _, y, times = unpacked_parts(parts, ("times", np.uint8))
            return packed_nodes(*key, bins, y, times)

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"bins": [b"".join(batch["bins"])], "y": [batch["y"].to_numpy().tobytes()], "keys": [batch["key"].to_numpy().tobytes()]})

        def whole_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            parts = pd.concat(batches, ignore_index=True)
            bins, keys, y = unpacked_parts(parts)
            for tree in range(parts["lot"].iloc[0], trees, tasks):
                times = draws(keys, tree, seed)
                drawn = np.flatnonzero(times)
                yield packed_nodes(tree, 1, bins[drawn], y[drawn], times[drawn])

        # A few subtrees for each task, however small their rows are: growing takes far longer than reading.
        tasks = (trees + sum(map(len, first.values()))) // 4 + 1
        schema = "tree int, node long, nodes binary, gains array<double>"
        if size > self.share:
            grown = rows.mapInPandas(deal, "tree int, node long, bins binary, y binary, times binary, keys binary") \
                .repartition(tasks, "tree", "node").groupBy("tree", "node").applyInPandas(subtree, schema)
        else:  # Every task gets all rows once, and draws those of its trees itself.
            lots = F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("lot")
            grown = rows.mapInPandas(pack, "bins binary, y binary, keys binary").select("*", lots) \
                .repartitionById(tasks, "lot").mapInPandas(whole_trees, schema)
        return ForestModel(stage(grown, "forest"), edges, first, trees)

    def _first_cuts(self, rows: DataFrame, inputs: int, size: int) -> dict[int, list[tuple[int, int, int, float]]]:
        """Cuts of all nodes that are too large for one task."""
        seed, least, first = self.seed, self.least, {}
        wide = {(tree, 1) for tree in range(self.trees)} if size > self.share else set()
        for _ in range(self.depth):
            if not wide:
                break

            def histograms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                sums: dict[tuple[int, int], np.ndarray] = {}
                for batch in batches:
                    bins, y, keys = unpacked(batch["bins"], inputs), batch["y"].to_numpy(), batch["key"].to_numpy()
                    cells = bins + np.arange(inputs) * BINS
                    for tree in sorted({t for t, _ in wide}):
                        times, node = draws(keys, tree, seed), places(bins, first.get(tree, []))
                        for n in (n for t, n in wide if t == tree):
                            here = (node == n) & (times > 0)
                            cell, w = cells[here].ravel(), times[here].astype(float)
                            sums[tree, n] = sums.get((tree, n), 0) + np.stack(
                                [np.bincount(cell, np.repeat(v, inputs), inputs * BINS) for v in (w, w * y[here])])
                for (tree, n), (count, total) in sums.items():
                    yield pd.DataFrame({"tree": tree, "node": n, "cell": np.arange(inputs * BINS), "count": count, "total": total})

            def cut(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
                count, total = (cells.sort_values("cell")[c].to_numpy().reshape(inputs, BINS) for c in ("count", "total"))
                gain = np.nan_to_num(explained(count.T.copy(), total.T.copy(), least).T, nan=-np.inf)
                i, at = np.unravel_index(gain.argmax(), gain.shape)
                sizes = count[i, :at + 1].sum(), count[i, at + 1:].sum()
                return pd.DataFrame([(*key, i, at, gain[i, at], *sizes)] if gain[i, at] > 1e-9 else [],
                                    columns=["tree", "node", "input", "bin", "gain", "low", "high"])

            found = rows.mapInPandas(histograms, "tree int, node long, cell int, count double, total double") \
                .groupBy("tree", "node", "cell").agg(F.sum("count").alias("count"), F.sum("total").alias("total")) \
                .groupBy("tree", "node").applyInPandas(cut, "tree int, node long, input int, bin int, gain double, low double, high double").collect()
            wide = {(r["tree"], 2 * r["node"] + side) for r in found for side, size in enumerate((r["low"], r["high"])) if size > self.share}
            for r in found:
                first.setdefault(r["tree"], []).append((r["node"], r["input"], r["bin"], r["gain"]))
        return first


class ForestModel(Model, MLWritable, MLReadable):
    """The mean of its trees' values.  ``table`` holds a row of packed nodes per subtree."""

    def __init__(self, table: DataFrame, edges: list[list[float]], first: dict[int, list[tuple[int, int, int, float]]], trees: int):
        super().__init__()
        self.table, self.edges, self.first, self.trees = table, edges, first, trees

    @property
    def featureImportances(self):
        """Share of the explained squared error by input, as a mean over trees."""
        cuts = [(tree, column, gain) for tree, found in self.first.items() for _, column, _, gain in found]
        gains = self.table.select("tree", F.posexplode("gains").alias("input", "gain")) \
            .union(self.table.sparkSession.createDataFrame(cuts, "tree int, input int, gain double")) \
            .groupBy("tree", "input").agg(F.sum("gain").alias("gain"))
        whole = gains.groupBy("tree").agg(F.sum("gain").alias("whole")).where("whole > 0")
        found = {r[0]: r[1] for r in gains.join(whole, "tree").groupBy("input").agg(F.sum(F.col("gain") / F.col("whole"))).collect()}
        return Vectors.dense([found.get(i, 0.0) / (sum(found.values()) or 1.0) for i in range(len(self.edges))])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        inputs, first, trees = len(self.edges), self.first, self.trees
        rows = stage(dataset.withColumn("_row", F.monotonically_increasing_id()), "rows-to-predict")

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"rows": [batch["_row"].to_numpy().tobytes()], "bins": [b"".join(batch["bins"])]})

        def values(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict[bytes, np.ndarray] = {}  # by the rows of a pack, over all trees that this task meets
            for batch in batches:
                for pair in batch.itertuples(index=False):
                    bins, nodes = np.frombuffer(pair.bins, np.uint8).reshape(-1, inputs), np.frombuffer(pair.nodes, NODE)
                    here = np.flatnonzero(places(bins, first.get(pair.tree, [])) == pair.node)
                    bins, at = bins[here], np.zeros(len(here), np.int64)
                    open_ones = np.arange(len(at))
                    while len(open_ones := open_ones[nodes["input"][at[open_ones]] >= 0]):
                        node = nodes[at[open_ones]]
                        at[open_ones] = node["left"] + (bins[open_ones, node["input"]] > node["bin"])
                    sums.setdefault(pair.rows, np.zeros(len(pair.rows) // 8))[here] += nodes["mean"][at]
            for keys, total in sums.items():
                yield pd.DataFrame({"_row": np.frombuffer(keys, np.int64), "value": total})

        packed = stage(binned(rows, self.edges, "_row").mapInPandas(pack, "rows binary, bins binary"), "packed-rows")
        found = packed.crossJoin(self.table.drop("gains")).mapInPandas(values, "_row long, value double") \
            .groupBy("_row").agg((F.sum("value") / trees).alias("prediction"))
        return rows.join(found, "_row").drop("_row")

    def write(self) -> MLWriter:
        return ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return ForestReader()


class ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        first = [[tree, *cut] for tree, cuts in self.model.first.items() for cut in cuts]
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession, {
            "edges": self.model.edges, "first": first, "trees": self.model.trees})
        self.model.table.write.parquet(f"{path}/trees")


class ForestReader(MLReader):
    def load(self, path: str) -> ForestModel:
        saved, first = DefaultParamsReader.loadMetadata(path, self.sparkSession), {}
        for tree, *cut in saved["first"]:
            first.setdefault(tree, []).append(tuple(cut))
        return ForestModel(self.sparkSession.read.parquet(f"{path}/trees"), saved["edges"], first, saved["trees"])
