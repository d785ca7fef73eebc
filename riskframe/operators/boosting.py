"""Gradient-boosted trees for a binary label, grown for many fits together.

The method is that of MLlib's boosted classifier: regression trees on the residuals of the log
loss, splits at the bins of every feature. MLlib runs a round of Spark jobs for every tree of every
fit. Here the rows are binned once, and one job for each level of a tree serves all fits: tasks sum
weights and residuals by node and bin, a shuffle adds them up by groups of features, and only the
best splits reach the driver. Of two nodes that one split made, only the smaller is summed; what its
parent has besides belongs to the other.

Fits that differ in their features alone share their trees until one of them splits on a feature
that another lacks, so leaving out features that are never used costs nothing.

Weights and residuals are whole multiples of a small unit. Their sums are therefore exact, and the
same rows give the same trees however they are spread over partitions.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.trees import Ensemble, Tree, kernels

BLOCK_ROWS = 50_000
CUT_ROWS = 50_000  # rows whose values set the bins; MLlib reads 10,000
CHUNK = 16  # features with about as many bins, whose sums travel together
REFRESH = 5  # trees after which the rows' margins are brought up to date and tree counts are judged
UNIT = 2.0**16


@dataclass(frozen=True)
class Fit:
    """One model to grow. ``features`` are places among the binned columns; ``weights`` are those of the classes 0 and 1.

    Rows of the fold ``left_out`` take no part. With ``holdout`` (a share of a million, places that
    always and places that never belong to it) those rows take no part either and judge the number of trees.
    """

    features: tuple[int, ...]
    trees: int = 20
    rate: float = 0.1
    depth: int = 5
    least: int = 1
    rows: float = 1.0
    columns: float = 1.0
    weights: tuple[float, float] = (1.0, 1.0)
    seed: int = 42
    left_out: int = -1
    holdout: tuple[int, tuple[int, ...], tuple[int, ...]] | None = None

    def __post_init__(self):
        if not 1 <= self.depth <= 30:
            raise ValueError(f"a tree can have 1 to 30 levels of splits, not {self.depth}")

    def setting(self) -> tuple:
        """All that decides on the trees besides the features."""
        return (self.rate, self.depth, self.least, self.rows, self.columns, self.weights, self.seed, self.left_out, self.holdout)


@dataclass
class Grown:
    """A tree under growth; a leaf is its own child."""

    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])
    weight: list[float] = field(default_factory=lambda: [0.0])
    residual: list[float] = field(default_factory=lambda: [0.0])
    gain: list[float] = field(default_factory=lambda: [0.0])
    open: list[int] = field(default_factory=lambda: [0])
    parents: list[int] = field(default_factory=list)  # for every two open nodes, the place of their parent among those open before

    def copy(self) -> Grown:
        return Grown(*(list(column) for column in vars(self).values()))

    def split(self, found: np.ndarray) -> None:
        """Split the open nodes; ``found`` has gain, feature, cut, weight and residual left of it, and those of the node."""
        nodes, self.open, self.parents = self.open, [], []
        for place, (node, (gain, feature, cut, weight, residual, all_weight, all_residual)) in enumerate(zip(nodes, found.tolist())):
            self.weight[node], self.residual[node] = all_weight, all_residual
            if gain <= 0:
                continue
            first = len(self.left)
            self.feature[node], self.cut[node], self.gain[node] = int(feature), int(cut), gain
            self.left[node], self.right[node] = first, first + 1
            self.open += [first, first + 1]
            self.parents.append(place)
            for child, w, r in ((first, weight, residual), (first + 1, all_weight - weight, all_residual - residual)):
                for column, value in zip((self.feature, self.cut, self.left, self.right, self.weight, self.residual, self.gain), (0, 0, child, child, w, r, 0.0)):
                    column.append(value)

    def values(self) -> np.ndarray:
        return np.array(self.residual) / np.maximum(self.weight, 1 / UNIT)

    def arrays(self) -> tuple:
        return tuple(np.array(x) for x in (self.feature, self.cut, self.left, self.right))

    def finished(self, cuts: Sequence[np.ndarray]) -> Tree:
        feature, cut, left, right = self.arrays()
        inner = left != np.arange(len(left))
        threshold = np.array([cuts[f][c] if i else 0.0 for f, c, i in zip(feature, cut, inner)])
        return Tree(np.where(inner, left, -1), np.where(inner, right, -1), np.where(inner, feature, -1), threshold, self.values(), np.array(self.weight), np.array(self.gain))


@dataclass
class Line:
    """Fits with the same trees so far. ``column`` is their place in the rows' margins, ``recent`` the trees that these lack.

    ``aim`` is their place in what the rows want of the tree under growth and ``drawn`` the features that it may use;
    ``summed`` is their place among the lines of the last level.
    """

    members: list[int]
    column: int = 0
    aim: int = 0
    drawn: list[int] = field(default_factory=list)
    summed: int = 0
    trees: list[Grown] = field(default_factory=list)
    recent: list[tuple] = field(default_factory=list)
    tree: Grown = field(default_factory=Grown)

    def split(self, found: dict[int, np.ndarray]) -> list[Line]:
        """Split the open nodes as ``found`` for every member; members that differ from the first go on in lines of their own."""
        parted: dict[bytes, list[int]] = {}
        for m in self.members:
            parted.setdefault(found[m].tobytes(), []).append(m)
        self.members, *others = parted.values()
        new = [Line(members, self.column, self.aim, self.drawn, self.summed, list(self.trees), list(self.recent), self.tree.copy()) for members in others]
        for line in (self, *new):
            line.tree.split(found[line.members[0]])
        return new


def row_tools() -> dict:
    """Functions on a block of rows, which travel to the tasks by value. A block is a dict of arrays; its bins are features x rows."""

    def leaves(tree: tuple, bins: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with those of the rows that reach it."""
        feature, cut, left, right = tree
        waiting = [(0, rows)]
        while waiting:
            node, own = waiting.pop()
            if left[node] == node:
                yield node, own
            elif len(own):
                below = bins[feature[node]][own] <= cut[node]
                waiting += [(right[node], own[~below]), (left[node], own[below])]

    def judges(fit: Fit, block: dict) -> np.ndarray:
        """Which rows are held out to judge the number of trees."""
        share, always, never = fit["holdout"]
        chosen = (block["draw"] < share) | np.isin(block["place"], always)
        return chosen & ~np.isin(block["place"], never) & (block["fold"] != fit["left_out"])

    def drawn(place: np.ndarray, seed: int, tree: int, share: float) -> np.ndarray:
        """A share of the rows, anew for every tree, by a hash of their values."""
        x = place.view(np.uint64) ^ np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
        for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            x = (x ^ (x >> np.uint64(30))) * np.uint64(factor)
        return (x >> np.uint64(11)) < np.uint64(int(share * 2**53))

    def margins(line: dict, block: dict) -> np.ndarray:
        """What the trees so far say; rows of the fold that is left out are not asked for."""
        out = block["margin"][line["column"]].copy() if len(block["margin"]) else np.zeros(len(block["label"]))
        rows = np.flatnonzero(block["fold"] != line["left_out"])
        for tree, values in line["recent"]:
            for leaf, own in leaves(tree, block["bins"], rows):
                out[own] += values[leaf]
        return out

    return {"leaves": leaves, "judges": judges, "drawn": drawn, "margins": margins}


def bin_cuts(rows: DataFrame, features: Sequence[str], total: int, most: int) -> list[np.ndarray]:
    """The values that part the bins of every feature, at most ``most - 1``: between neighbours if a feature has few values, else at quantiles."""
    some = rows if total <= CUT_ROWS else rows.where(F.pmod(F.xxhash64("_place", F.lit("cuts")), F.lit(total)) < CUT_ROWS)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.ascontiguousarray(c.to_numpy(zero_copy_only=False), float).tobytes() for c in batch.columns]
            yield pa.RecordBatch.from_pydict({"feature": pa.array(range(len(values)), pa.int32()), "seen": pa.array(values, pa.binary())})

    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        seen, counts = np.unique(np.frombuffer(b"".join(pdf["seen"])), return_counts=True)
        at = np.arange(len(seen) - 1)
        if len(seen) > most:
            at = np.unique(np.searchsorted(counts.cumsum(), counts.sum() * np.arange(1, most) / most))
            at = at[at < len(seen) - 1]
        return pd.DataFrame({"feature": pdf["feature"].iloc[:1], "cuts": [seen[at] / 2 + seen[at + 1] / 2]})

    plain = some.select(*[F.col(f"`{c}`").cast("double") for c in features])
    found = plain.mapInArrow(turned, "feature int, seen binary").groupBy("feature").applyInPandas(cut, "feature int, cuts array<double>")
    by_feature = {r["feature"]: np.array(r["cuts"], float) for r in found.collect()}
    return [by_feature.get(j, np.zeros(0)) for j in range(len(features))]


def binned_blocks(rows: DataFrame, features: Sequence[str], cuts: list[np.ndarray], label: str) -> RDD:
    """The rows as blocks of small integers, on as many partitions as tasks can run at the same time."""
    spark = rows.sparkSession
    known = spark.sparkContext.broadcast(cuts)
    names = ["label", "fold", "place", "draw"]

    def block(parts: list[tuple]) -> pa.RecordBatch:
        bins, *others = (np.concatenate(x, axis=-1) for x in zip(*parts))
        content = pickle.dumps({"bins": bins, "margin": np.zeros((0, 0))} | dict(zip(names, others)), protocol=5)
        return pa.RecordBatch.from_pydict({"block": pa.array([content], pa.binary())})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            head, values = ([c.to_numpy(zero_copy_only=False) for c in part] for part in (batch.columns[: len(names)], batch.columns[len(names) :]))
            parts.append((np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(known.value, values)]), *head))
            held += batch.num_rows
            if held >= BLOCK_ROWS:
                yield block(parts)
                parts, held = [], 0
        if held:
            yield block(parts)

    plain = rows.select(
        F.when(F.col(label) == 1, 1.0).otherwise(-1.0).alias("label"),
        F.col("_fold").cast("int").alias("fold"),
        F.col("_place").alias("place"),
        F.col("_draw").cast("int").alias("draw"),
        *[F.col(f"`{c}`").cast("double") for c in features],
    )
    return plain.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(packed, "block binary").rdd.map(lambda r: pickle.loads(r[0]))


def _plain(line: Line, fit: Fit) -> dict:
    """What tasks need to know of a line."""
    return vars(fit) | {"column": line.column, "recent": line.recent, "number": len(line.trees)}


def _chunks(cuts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The features that have something to split, those with about as many bins together."""
    usable = [f for f in np.argsort([len(c) for c in cuts], kind="stable") if len(cuts[f])] or [0]
    return [np.sort(usable[k : k + CHUNK]) for k in range(0, len(usable), CHUNK)]


def _drawn(line: Line, fits: Sequence[Fit], cuts: Sequence[np.ndarray]) -> list[list[int]]:
    """The features that the tree under growth may use, for every member."""
    fit = fits[line.members[0]]
    drawn = np.random.default_rng([fit.seed, len(line.trees)]).random(len(cuts)) < fit.columns
    sets = [[f for f in fits[m].features if len(cuts[f])] for m in line.members]
    # A draw that misses all of a fit's features leaves it every one of them.
    return [[f for f in own if drawn[f]] or own or [0] for own in sets]


def _packing(fit: Fit) -> tuple[np.ndarray, int, float]:
    """The weights of both classes in units; and how a sum tells the number of rows from their residuals: up to so many rows, each counts so much."""
    weights = np.rint(np.array(fit.weights) * UNIT)
    bits = int(np.ceil(np.log2(4 * weights.max())))  # a residual is at most 4
    rows = max(0, (51 - bits) // 2)
    return weights, 2**rows, 2.0 ** (bits + rows + 2)


def aimed(blocks: RDD, lines: list[Line], fits: Sequence[Fit], cuts: Sequence[np.ndarray]) -> RDD:
    """What the next tree of every line is grown on: for each row its weighted residual, packed with a count of one, or 0 if it takes no part."""
    asked = []
    for aim, line in enumerate(lines):
        line.aim, line.drawn = aim, sorted(set().union(*_drawn(line, fits, cuts)))
        fit = fits[line.members[0]]
        asked.append(_plain(line, fit) | {"packing": _packing(fit)})
        asked[-1].pop("features")
    known, tools = blocks.context.broadcast(asked), row_tools()

    def value(line: dict, block: dict) -> np.ndarray:
        label, (weights, _, one) = block["label"], line["packing"]
        takes_part = block["fold"] != line["left_out"]
        if line["holdout"] is not None:
            takes_part &= ~tools["judges"](line, block)
        if line["rows"] < 1:
            takes_part &= tools["drawn"](block["place"], line["seed"], line["number"], line["rows"])
        residual = label if line["number"] == 0 else 4 * label / (1 + np.exp(2 * label * tools["margins"](line, block)))
        return np.where(takes_part, one + np.rint(np.where(label > 0, weights[1], weights[0]) * residual), 0.0)

    return blocks.map(lambda block: {"bins": block["bins"], "positive": block["label"] > 0, "value": np.stack([value(line, block) for line in known.value])})


def best_splits(rows: RDD, before: RDD | None, lines: list[Line], fits: Sequence[Fit], cuts: Sequence[np.ndarray]) -> tuple[dict[int, np.ndarray], RDD]:
    """For every fit the best split of its open nodes: gain, feature, cut, weight and residual on the left and in all.

    Also returns the sums of all open nodes, which the next level wants as ``before``. Without them every node is summed.
    """
    asked, chunks = [], _chunks(cuts)
    widths = [max(len(cuts[f]) for f in chunk) + 1 for chunk in chunks]
    for i, line in enumerate(lines):
        fit, tree = fits[line.members[0]], line.tree
        small = np.arange(len(tree.open))
        if before is not None:
            weight = np.array(tree.weight)[tree.open].reshape(-1, 2)
            small = 2 * np.arange(len(weight)) + weight.argmin(axis=1)
        slots = np.full(len(tree.left), -1)
        slots[np.array(tree.open)[small]] = np.arange(len(small))
        asked.append({"aim": line.aim, "summed": line.summed, "least": fit.least, "packing": _packing(fit), "sets": _drawn(line, fits, cuts)})
        asked[-1]["chunks"] = [np.intersect1d(chunk, line.drawn) for chunk in chunks]
        asked[-1] |= {"tree": tree.arrays(), "slots": slots, "small": small, "parents": np.array(tree.parents, int), "open": len(tree.open)}
        line.summed = i
    known = rows.context.broadcast(asked)
    leaves = row_tools()["leaves"]

    def sums(blocks: Iterator[dict]) -> Iterator[tuple]:
        total: dict[tuple, dict[int, np.ndarray]] = {}
        for block in blocks:
            for i, line in enumerate(known.value):
                weights, most, one = line["packing"]
                value, n_slots = block["value"][line["aim"]], len(line["small"])
                reached = [(line["slots"][leaf], own) for leaf, own in leaves(line["tree"], block["bins"], np.flatnonzero(value)) if line["slots"][leaf] >= 0]
                own = np.concatenate([np.zeros(0, int), *(x for _, x in reached)])
                start = np.repeat([2 * slot for slot, _ in reached], [len(x) for _, x in reached]).astype(int)
                start, value = start + block["positive"][own], value[own]
                for chunk, (features, width) in enumerate(zip(line["chunks"], widths)):
                    if not len(features):
                        continue
                    sums = total.setdefault((line["aim"], chunk), {}).setdefault(i, np.zeros((len(features), 2 + (line["least"] > 1), n_slots, width)))
                    for first in range(0, len(own), most):
                        part = slice(first, first + most)
                        rows, place = own[part], start[part] * width
                        found = np.stack([np.bincount(place + block["bins"][f][rows], value[part], 2 * n_slots * width) for f in features])
                        found = found.reshape(len(features), n_slots, 2, width)
                        count = np.rint(found / one)
                        sums[:, 0] += count[:, :, 0] * weights[0] + count[:, :, 1] * weights[1]
                        sums[:, 1] += (found - count * one).sum(axis=2)
                        if line["least"] > 1:
                            sums[:, 2] += count.sum(axis=2)
        yield from total.items()

    def completed(both: tuple[dict, dict]) -> dict[int, np.ndarray]:
        """Add the larger nodes: what their parents have besides the smaller ones."""
        parents, found = both
        out = {}
        for i, small in found.items():
            line = known.value[i]
            out[i] = np.empty((*small.shape[:2], line["open"], small.shape[3]))
            out[i][:, :, line["small"]] = small
            out[i][:, :, line["small"] ^ 1] = parents[line["summed"]][:, :, line["parents"]] - small
        return out

    def best(item: tuple) -> Iterator[tuple]:
        (_, chunk), by_line = item
        for i, found in by_line.items():
            line = known.value[i]
            left = found.cumsum(axis=3)
            whole = left[..., -1:]
            right = whole - left
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = (left[:, 1] ** 2 / left[:, 0] + right[:, 1] ** 2 / right[:, 0] - whole[:, 1] ** 2 / whole[:, 0]) / whole[:, 0]
            enough = np.minimum(left[:, -1], right[:, -1]) >= line["least"] if line["least"] > 1 else np.minimum(left[:, 0], right[:, 0]) > 0
            gain = np.where(enough & (gain > 1e-12), gain, 0.0)
            nodes = np.arange(line["open"])
            for member, own in enumerate(line["sets"]):
                mine = np.flatnonzero(np.isin(line["chunks"][chunk], own))
                if len(mine):
                    at = gain[mine].transpose(1, 0, 2).reshape(line["open"], -1).argmax(axis=1)
                    k, cut = mine[at // found.shape[3]], at % found.shape[3]
                    parts = [left[k, 0, nodes, cut], left[k, 1, nodes, cut], whole[k, 0, nodes, 0], whole[k, 1, nodes, 0]]
                    yield i, member, np.stack([gain[k, nodes, cut], line["chunks"][chunk][k], cut, *(x / UNIT for x in parts)], axis=1)

    found, parts = rows.mapPartitions(sums), rows.getNumPartitions()
    if parts > 1:
        found = found.reduceByKey(lambda a, b: {i: a[i] + b[i] for i in a}, parts)
    if before is not None:
        found = before.join(found, parts).mapValues(completed)
    if parts > 1:
        found = found.persist(StorageLevel.MEMORY_AND_DISK)
    out: dict[int, np.ndarray] = {}
    for i, member, split in found.flatMap(best).collect():
        fit = lines[i].members[member]
        known_split = out.setdefault(fit, split)
        # Of equal gains that of the first feature counts.
        better = (split[:, 0] > known_split[:, 0]) | (split[:, 0] == known_split[:, 0]) & (split[:, 1] < known_split[:, 1])
        out[fit] = np.where(better[:, None], split, known_split)
    return out, found


def holdout_aucs(blocks: RDD, lines: list[Line], fits: Sequence[Fit]) -> list[list[float | None]]:
    """For every line the AUC on its held-out rows after each of its recent trees. A holdout has bounded size and is ranked in one task."""
    known = blocks.context.broadcast([_plain(line, fits[line.members[0]]) for line in lines])
    tools, auc = row_tools(), kernels()["auc"]

    def staged(block: dict) -> Iterator[tuple]:
        for i, line in enumerate(known.value):
            rows = np.flatnonzero(tools["judges"](line, block))
            margin = tools["margins"](line | {"recent": []}, block)
            for t, (tree, values) in enumerate(line["recent"]):
                for leaf, own in tools["leaves"](tree, block["bins"], rows):
                    margin[own] += values[leaf]
                yield (i, t), (margin[rows], block["label"][rows])

    def judged(parts: Iterator[tuple]) -> float | None:
        margin, label = (np.concatenate(x) for x in zip(*parts))
        return auc(margin, label)

    found = dict(blocks.flatMap(staged).groupByKey(blocks.getNumPartitions()).mapValues(judged).collect())
    known.unpersist()
    return [[found.get((i, t)) for t in range(len(line.recent))] for i, line in enumerate(lines)]


def refreshed(blocks: RDD, lines: list[Line], fits: Sequence[Fit]) -> RDD:
    """The blocks with one margin per line, all trees included."""
    known = [_plain(line, fits[line.members[0]]) for line in lines]
    tools = row_tools()
    for column, line in enumerate(lines):
        line.column, line.recent = column, []
    return blocks.map(lambda block: block | {"margin": np.stack([tools["margins"](line, block) for line in known])}).persist(StorageLevel.MEMORY_AND_DISK)


def grow(blocks: RDD, fits: Sequence[Fit], cuts: list[np.ndarray], ended: Callable[[dict[int, list[float | None]]], set[int]]) -> list[list[Grown]]:
    """Grow the trees of all fits side by side.

    ``ended`` is told from time to time the AUCs that further trees brought the fits with a
    holdout, and names the fits that need no more.
    """
    alike: dict[tuple, list[int]] = {}
    for i, fit in enumerate(fits):
        alike.setdefault(fit.setting(), []).append(i)
    lines, done = [Line(members) for members in alike.values()], {}
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    while lines:
        for line in lines:
            line.tree = Grown()
        rows, sums = aimed(blocks, lines, fits, cuts).persist(StorageLevel.MEMORY_AND_DISK), None
        for level in range(max(fit.depth for fit in fits)):
            growing = [line for line in lines if line.tree.open and level < fits[line.members[0]].depth]
            if not growing:
                break
            # On one partition the sums are not kept: joining them takes longer than summing every node.
            older, shared = sums, rows.getNumPartitions() > 1
            found, sums = best_splits(rows, sums if shared else None, growing, fits, cuts)
            if shared and older is not None:
                older.unpersist()
            for line in growing:
                lines += line.split(found)
        rows.unpersist()
        if sums is not None:
            sums.unpersist()
        for line in lines:
            rate = fits[line.members[0]].rate if line.trees else 1.0
            line.recent.append((line.tree.arrays(), rate * line.tree.values()))
            line.trees.append(line.tree)
        full = {m for line in lines for m in line.members if len(line.trees) >= fits[m].trees}
        if not full and len(lines[0].trees) % REFRESH:
            continue
        judged = [line for line in lines if fits[line.members[0]].holdout is not None]
        aucs = holdout_aucs(blocks, judged, fits) if judged else []
        full |= ended({m: found for line, found in zip(judged, aucs) for m in line.members})
        for line in lines:
            done |= dict.fromkeys(line.members, line.trees)
            line.members = [m for m in line.members if m not in full]
        lines = [line for line in lines if line.members]
        older = blocks
        if lines:
            blocks = refreshed(blocks, lines, fits)
            blocks.count()
        older.unpersist()
    return [done[i] for i in range(len(fits))]
