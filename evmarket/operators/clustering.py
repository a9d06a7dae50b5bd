"""K-means site clustering of charging stations on location and power.

Stations are z-scored on latitude, longitude and power, identical z-points are merged into
weighted points, and many K-means models (every k of a sweep times several random starts)
are fitted together: each Lloyd pass is one Spark job in which every partition assigns its
points for all models with numpy and emits per-(model, cluster) partial sums, which a small
shuffle reduces to the new centres. Seeding is k-means|| run the same batched way: a few
oversampling passes give O(k) candidates per model, which k-means++ reduces to k on the driver.
Only model parameters and candidates - O(models x k) points - travel to the driver.

Where there are many points, the models first settle on the means of small cells, each model in a task of its own as
cells are few (k-means++ on the cells gives its first centres), then on those of finer ones if there are very many, then
on the points themselves. By then centres hardly move, so most cells, and most points of the others, cannot change their
cluster any more: they are summed once, and only the points between two clusters take part in every pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from evmarket.functions.numbers import coerce_numeric

FEATURES = ("latitude", "longitude", "power_kw")
Z_FEATURES = ("z_latitude", "z_longitude", "z_power")
# Lloyd iterations of the seeding's local refinement over the candidate set.
LOCAL_ITERATIONS = 30


def complete_features(raw: DataFrame, code: str = "BR") -> DataFrame:
    """Raw stations of ``code`` (exact, case-sensitive) with location and numeric power.

    Rows with a missing or invalid power are dropped rather than zeroed.
    """
    return (
        raw.filter(F.col("country_code") == F.lit(code))
        .filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .select("id", "latitude", "longitude", coerce_numeric("power_kw").alias("power_kw"))
        .filter(F.col("power_kw").isNotNull())
    )


def standardize_features(features: DataFrame) -> DataFrame:
    """Add z-scores: (value - mean) / population deviation, a zero deviation counting as 1."""
    stats = features.agg(
        *[F.avg(c).alias(f"__m{i}") for i, c in enumerate(FEATURES)],
        *[F.stddev_pop(c).alias(f"__s{i}") for i, c in enumerate(FEATURES)],
    )
    out = features.crossJoin(F.broadcast(stats))
    for i, (c, z) in enumerate(zip(FEATURES, Z_FEATURES)):
        sd = F.col(f"__s{i}")
        out = out.withColumn(z, (F.col(c) - F.col(f"__m{i}")) / F.when(sd > 0, sd).otherwise(F.lit(1.0)))
    return out.drop(*[f"__m{i}" for i in range(3)], *[f"__s{i}" for i in range(3)])


def weighted_points(standardized: DataFrame) -> DataFrame:
    """Distinct z-points with their multiplicity and a stable hash for random draws."""
    return (
        standardized.groupBy(*Z_FEATURES)
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .withColumn("h", F.xxhash64(*Z_FEATURES))
    )


# ----------------------------------------------------------------------------- numpy kernels

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    # splitmix64 finaliser: a well-spread 64-bit hash of a 64-bit input.
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(h: np.ndarray, model: int, step: int, seed: int) -> np.ndarray:
    """Uniform draws in (0, 1), one per point, fixed by (point hash, model, step, seed)."""
    with np.errstate(over="ignore"):
        salt = _mix(np.array([seed * 1_000_003 + model * 1_009 + step], dtype=np.uint64) + _GOLDEN)
        bits = _mix(h.astype(np.uint64) ^ salt)
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _sq_dist(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, points x centres.

    Summed coordinate by coordinate, in the order of :func:`nearest_centre`, so the fit and the
    Spark expression that labels the stations agree to the last bit on near-ties.
    """
    d = (x[:, 0, None] - centres[None, :, 0]) ** 2
    for j in range(1, x.shape[1]):
        d += (x[:, j, None] - centres[None, :, j]) ** 2
    return d


def _points(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = pdf[list(Z_FEATURES)].to_numpy(dtype=np.float64)
    return x, pdf["w"].to_numpy(dtype=np.float64), pdf["h"].to_numpy(dtype=np.int64)


SEED_SCHEMA = "model int, key double, z0 double, z1 double, z2 double"
STEP_SCHEMA = (
    "model int, cluster int, w double, s0 double, s1 double, s2 double, cost double, "
    "far double, f0 double, f1 double, f2 double"
)
STEP_COLUMNS = tuple(column.split()[0] for column in STEP_SCHEMA.split(", "))


def _seed_step(models: dict[int, np.ndarray], step: int, seed: int):
    """Per partition, each model's best candidate for its next k-means++ centre."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[float, np.ndarray]] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x, w, h = _points(pdf)
            for model, centres in models.items():
                weight = w if len(centres) == 0 else w * _sq_dist(x, centres).min(axis=1)
                u = _uniform(h, model, step, seed)
                with np.errstate(divide="ignore"):
                    key = np.where(weight > 0, -np.log(u) / weight, np.inf)
                i = int(np.argmin(key))
                if np.isfinite(key[i]) and (model not in best or key[i] < best[model][0]):
                    best[model] = (float(key[i]), x[i])
        rows = [(m, k, *p) for m, (k, p) in best.items()]
        yield pd.DataFrame(rows, columns=["model", "key", "z0", "z1", "z2"])

    return run


def _sample_step(models: dict[int, np.ndarray], sizes: dict[int, int], step: int, seed: int):
    """Per partition, each model's ``sizes[m]`` points with the smallest keys -log(u) / (w d^2).

    Keeping the smallest keys over all partitions draws that many points without replacement
    with probability proportional to w d^2 (exponential keys), with no global sum needed.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            x, w, h = _points(pdf)
            for model, centres in models.items():
                weight = w * _sq_dist(x, centres).min(axis=1)
                u = _uniform(h, model, step, seed)
                with np.errstate(divide="ignore"):
                    key = np.where(weight > 0, -np.log(u) / weight, np.inf)
                keys, pts = key, x
                if model in best:
                    keys = np.concatenate([best[model][0], key])
                    pts = np.vstack([best[model][1], x])
                n = sizes[model]
                if len(keys) > n:
                    idx = np.argpartition(keys, n - 1)[:n]
                    keys, pts = keys[idx], pts[idx]
                best[model] = (keys, pts)
        rows = [
            (m, float(k), *p)
            for m, (keys, pts) in best.items()
            for k, p in zip(keys, pts)
            if np.isfinite(k)
        ]
        yield pd.DataFrame(rows, columns=["model", "key", "z0", "z1", "z2"])

    return run


class _Sums:
    """Per (model, cluster): weight, weighted sums and cost of the points added.

    The point farthest from its centre (the replacement for a cluster that empties) is
    reported on the row of its own cluster; other clusters report -1.
    """

    def __init__(self):
        self.parts: dict[int, list[np.ndarray]] = {}

    def add(self, model: int, k: int, x: np.ndarray, w: np.ndarray, label: np.ndarray, dmin: np.ndarray, spread=0.0) -> None:
        """``dmin`` is the squared distance to the own centre, ``spread`` the cost within each of ``x`` if it stands for several."""
        if not len(x):
            return
        part = [
            np.bincount(label, weights=w, minlength=k),
            *[np.bincount(label, weights=w * x[:, j], minlength=k) for j in range(3)],
            np.bincount(label, weights=w * dmin + spread, minlength=k),
        ]
        far = np.full(k, -1.0)
        far_pt = np.zeros((k, 3))
        i = int(np.argmax(dmin))
        far[label[i]] = dmin[i]
        far_pt[label[i]] = x[i]
        if model in self.parts:
            old = self.parts[model]
            sums = [old[i] + part[i] for i in range(5)]
            better = far > old[5]
            self.parts[model] = sums + [np.where(better, far, old[5]), np.where(better[:, None], far_pt, old[6])]
        else:
            self.parts[model] = part + [far, far_pt]

    def frame(self, *others: str) -> pd.DataFrame:
        """A row per (model, cluster), with nulls in the columns ``others``."""
        rows = []
        for model, a in self.parts.items():
            for c in np.nonzero(a[0] > 0)[0]:
                rows.append((model, int(c), a[0][c], a[1][c], a[2][c], a[3][c], a[4][c], a[5][c], *a[6][c]))
        return pd.DataFrame(rows, columns=STEP_COLUMNS).assign(**dict.fromkeys(others))


def _nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest centre, its squared distance, and all squared distances."""
    d = _sq_dist(x, centres)
    label = d.argmin(axis=1)
    return label, d[np.arange(len(x)), label], d


def _lead(label: np.ndarray, dmin: np.ndarray, d: np.ndarray) -> np.ndarray:
    """How much nearer the nearest centre is than the second. ``d`` is used up."""
    d[np.arange(len(d)), label] = np.inf
    return np.sqrt(d.min(axis=1)) - np.sqrt(dmin)


def _lloyd_step(models: dict[int, np.ndarray]):
    """The sums of each partition's points for every model."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums()
        for pdf in batches:
            if pdf.empty:
                continue
            x, w, _ = _points(pdf)
            for model, centres in models.items():
                label, dmin, _ = _nearest(x, centres)
                sums.add(model, len(centres), x, w, label, dmin)
        yield sums.frame()

    return run


def _cell_step(models: dict[int, np.ndarray], reach: dict[int, float]):
    """The sums of the cells that stay in one cluster, and the other cells with a bit for each model that needs their points.

    A cell stays if none of its points can change its cluster while no centre of the model moves by more than its ``reach``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums()
        for pdf in batches:
            if pdf.empty:
                continue
            x, w, _ = _points(pdf)
            low, high = (pdf[[f"{end}{j}" for j in range(3)]].to_numpy(dtype=np.float64) for end in ("low", "high"))
            middle, radius = (low + high) / 2, np.sqrt(((high - low) ** 2).sum(axis=1)) / 2
            split = np.zeros((len(x), len(models)), bool)
            for i, (model, centres) in enumerate(models.items()):
                label, dmin, d = _nearest(middle, centres)
                split[:, i] = _lead(label, dmin, d) <= 2 * (radius + reach[model])
                whole = ~split[:, i]
                own = ((x[whole] - centres[label[whole]]) ** 2).sum(axis=1)
                sums.add(model, len(centres), x[whole], w[whole], label[whole], own, pdf["spread"].to_numpy()[whole])
            some = split.any(axis=1)
            bits = np.packbits(split[some], axis=1)
            cells = {"cell": pdf["cell"].to_numpy()[some], "models": [row.tobytes() for row in bits]}
            yield pd.DataFrame(dict.fromkeys(STEP_COLUMNS) | cells)
        yield sums.frame("cell", "models")

    return run


def _point_step(models: dict[int, np.ndarray], reach: dict[int, float]):
    """The sums of the points that stay in their cluster while no centre of the model moves by more than its ``reach``, and the other points.

    Each model takes the points whose cell has its bit set. The points left open come as blocks of coordinates and weight.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums()
        for pdf in batches:
            if pdf.empty:
                continue
            x, w, _ = _points(pdf)
            bits = np.frombuffer(b"".join(pdf["models"]), np.uint8).reshape(len(x), -1)
            takes = np.unpackbits(bits, axis=1, count=len(models)).astype(bool)
            blocks = []
            for i, (model, centres) in enumerate(models.items()):
                here = np.flatnonzero(takes[:, i])
                px, pw = x[here], w[here]
                label, dmin, d = _nearest(px, centres)
                still = _lead(label, dmin, d) > 2 * reach[model]
                sums.add(model, len(centres), px[still], pw[still], label[still], dmin[still])
                if not still.all():
                    blocks.append((model, np.column_stack([px[~still], pw[~still]]).tobytes()))
            found = pd.DataFrame(blocks, columns=["model", "points"])
            yield found.assign(**dict.fromkeys(STEP_COLUMNS[1:]))
        yield sums.frame("points")

    return run


def _open_step(models: dict[int, np.ndarray]):
    """The sums of the points left open, for every model."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = _Sums()
        for pdf in batches:
            for model, block in zip(pdf["model"], pdf["points"]):
                if model in models:
                    points = np.frombuffer(block).reshape(-1, 4)
                    label, dmin, _ = _nearest(points[:, :3], models[model])
                    sums.add(model, len(models[model]), points[:, :3], points[:, 3], label, dmin)
        yield sums.frame()

    return run


# ----------------------------------------------------------------------------- batched fitting


# Largest move of a settled centre, in standard deviations: beyond rounding, and far below any distance that matters.
SETTLED = 1e-7
# Every model settles in a finite number of passes; more than this many points to a fault.
MAX_PASSES = 10_000
# Points beyond this number are put in cells, at most about this many, whose widths are powers of two.
MOST_CELLS = 30_000
CELL_WIDTHS = tuple(2.0 ** -i for i in range(-2, 11))
# Several times as many points as this are put in finer cells too, at most about this many. Centres that settled on those
# are so close that few points stay open, however many there are.
MOST_FINE_CELLS = 400_000
# On the cells' means, centres need only come close to where they settle on the points.
NEAR, NEAR_PASSES = 1e-5, 200
# How far a model's centres may move, in standard deviations, before all points are looked at again,
# and how much farther after each time they did.
REACH, MORE_REACH = 5e-3, 4.0
FINE_REACH = 1e-3


@dataclass
class KMeansModel:
    """One fitted model: its k, start, centres (z-space) and total squared distance."""

    k: int
    start: int
    centres: np.ndarray
    cost: float = float("inf")
    converged: bool = False
    iterations: int = 0


def _first_centres(points: DataFrame, models: dict[int, int], seed: int) -> dict[int, np.ndarray]:
    """One point per model, drawn with probability proportional to its weight."""
    empty = {m: np.zeros((0, 3)) for m in models}
    picks = (
        points.mapInPandas(_seed_step(empty, 0, seed), SEED_SCHEMA)
        .groupBy("model")
        .agg(F.min_by(F.struct("z0", "z1", "z2"), "key").alias("p"))
        .collect()
    )
    return {r.model: np.array([[r.p.z0, r.p.z1, r.p.z2]]) for r in picks}


def _oversample(points: DataFrame, centres: dict[int, np.ndarray], sizes: dict[int, int], step: int, seed: int):
    """Each model's ``sizes[m]`` new candidates, drawn by w d^2 from the current candidates."""
    keyed = points.mapInPandas(_sample_step(centres, sizes, step, seed), SEED_SCHEMA)
    # A per-model top-n: Spark limits each partition's rows before the shuffle.
    rank = F.row_number().over(Window.partitionBy("model").orderBy("key"))
    size = F.element_at(F.create_map(*[v for m, n in sizes.items() for v in (F.lit(m), F.lit(n))]), F.col("model"))
    return keyed.withColumn("rank", rank).filter(F.col("rank") <= size).collect()


def _local_kmeans_pp(cand: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Weighted k-means++ over a small candidate set, then Lloyd on it until labels settle."""
    chosen = [int(rng.choice(len(cand), p=weight / weight.sum()))]
    d = ((cand - cand[chosen[0]]) ** 2).sum(axis=1)
    for _ in range(1, k):
        mass = weight * d
        if mass.sum() <= 0:
            break
        i = int(rng.choice(len(cand), p=mass / mass.sum()))
        chosen.append(i)
        d = np.minimum(d, ((cand - cand[i]) ** 2).sum(axis=1))
    centres = cand[chosen]
    for _ in range(LOCAL_ITERATIONS):
        label = _sq_dist(cand, centres).argmin(axis=1)
        moved = centres.copy()
        for c in range(len(centres)):
            members = label == c
            if weight[members].sum() > 0:
                moved[c] = (weight[members, None] * cand[members]).sum(axis=0) / weight[members].sum()
        if np.array_equal(moved, centres):
            break
        centres = moved
    if len(centres) < k:
        # Fewer distinct candidates than k: repeat one; the distributed Lloyd moves an empty
        # cluster to the farthest point.
        centres = np.vstack([centres, np.repeat(centres[:1], k - len(centres), axis=0)])
    return centres


def _seed(
    points: DataFrame, specs: dict[int, tuple[int, int]], seed: int, rounds: int = 2, oversampling: float = 2.0,
) -> dict[int, np.ndarray]:
    """Initial centres by k-means||: a few oversampling passes, then k-means++ on the candidates.

    Every model gets one weighted draw, then ``rounds`` passes each add ``oversampling * k``
    candidates drawn by w d^2; a last pass weighs each candidate by the points nearest to it,
    and weighted k-means++ with a local Lloyd picks the k centres on the driver. The candidate
    set is O(rounds * k) points per model whatever the data size; the number of passes is
    ``rounds + 2`` instead of k.
    """
    cands = _first_centres(points, {m: k for m, (k, _) in specs.items()}, seed)
    sizes = {m: max(1, int(round(oversampling * k))) for m, (k, _) in specs.items() if k > 1}
    for step in range(1, rounds + 1):
        if not sizes:
            break
        for r in _oversample(points, {m: cands[m] for m in sizes}, sizes, step, seed):
            cands[r.model] = np.vstack([cands[r.model], [r.z0, r.z1, r.z2]])
    weights = _step(points, cands)
    centres = {}
    for m, (k, start) in specs.items():
        cand = cands[m]
        weight = np.zeros(len(cand))
        for r in weights.get(m, []):
            weight[r.cluster] = r.w
        keep = weight > 0
        rng = np.random.default_rng([seed, m])
        centres[m] = _local_kmeans_pp(cand[keep], weight[keep], k, rng)
    return centres


def _collect_sums(rows: DataFrame) -> dict[int, list]:
    found = (
        rows.groupBy("model", "cluster")
        .agg(
            F.sum("w").alias("w"),
            F.sum("s0").alias("s0"),
            F.sum("s1").alias("s1"),
            F.sum("s2").alias("s2"),
            F.sum("cost").alias("cost"),
            F.max_by(F.struct("f0", "f1", "f2"), "far").alias("f"),
            F.max("far").alias("far"),
        )
        .collect()
    )
    out: dict[int, list] = {}
    for r in found:
        out.setdefault(r.model, []).append(r)
    return out


def _gather_sums(rows: DataFrame) -> dict[int, list]:
    """The same as :func:`_collect_sums` for rows from a task per core: adding up their few sums here spares a pass its shuffle."""
    return _total(rows.toArrow().to_pandas())


def _total(rows: pd.DataFrame) -> dict[int, list]:
    found = rows.sort_values("far", kind="stable").groupby(["model", "cluster"], as_index=False).agg(
        {name: "sum" for name in ("w", "s0", "s1", "s2", "cost")} | {name: "last" for name in ("far", "f0", "f1", "f2")})
    out: dict[int, list] = {}
    for model, cluster, w, s0, s1, s2, cost, far, *f in found.itertuples(index=False, name=None):
        out.setdefault(model, []).append(Row(
            cluster=cluster, w=w, s0=s0, s1=s1, s2=s2, cost=cost, f=Row(**dict(zip(("f0", "f1", "f2"), f))), far=far))
    return out


def _step(points: DataFrame, models: dict[int, np.ndarray]) -> dict[int, list]:
    return _collect_sums(points.mapInPandas(_lloyd_step(models), STEP_SCHEMA))


def _move(mod: KMeansModel, rows: list, tol: float) -> None:
    """Move the centres to the means of their clusters, and an empty cluster's to the farthest point."""
    new = mod.centres.copy()
    seen = set()
    for r in rows:
        new[r.cluster] = [r.s0 / r.w, r.s1 / r.w, r.s2 / r.w]
        seen.add(r.cluster)
    mod.cost = float(sum(r.cost for r in rows))
    empty = [c for c in range(len(new)) if c not in seen]
    if empty:
        far = max(rows, key=lambda r: r.far)
        new[empty[0]] = [far.f.f0, far.f.f1, far.f.f2]
    shift = float(np.abs(new - mod.centres).max()) if len(new) else 0.0
    mod.converged = not empty and shift <= tol
    mod.centres = new
    mod.iterations += 1


def _active(models: dict[int, KMeansModel], max_iter: int) -> dict[int, np.ndarray]:
    return {m: mod.centres for m, mod in models.items() if not mod.converged and mod.iterations < max_iter}


def _settle(points: DataFrame, models: dict[int, KMeansModel], max_iter: int, tol: float) -> None:
    """Lloyd passes over all points until every model's centres stop moving."""
    while active := _active(models, max_iter):
        for m, rows in _step(points, active).items():
            _move(models[m], rows, tol)


def _fit_on_cells(cells: DataFrame, specs: dict[int, tuple[int, int]], seed: int, max_iter: int) -> dict[int, KMeansModel]:
    """Every (k, start) model seeded by k-means++ and nearly settled on the cells.

    Cells are few whatever the number of points, so each model gets a copy of them and makes all its passes in one task.
    """

    def fit(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        m = int(key[0])
        k, start = specs[m]
        own = own.sort_values(["h", *Z_FEATURES])
        x, w, _ = _points(own)
        mod = KMeansModel(k=k, start=start, centres=_local_kmeans_pp(x, w, k, np.random.default_rng([seed, m])))
        while not mod.converged and mod.iterations < max_iter:
            label, dmin, _ = _nearest(x, mod.centres)
            sums = _Sums()
            sums.add(m, k, x, w, label, dmin)
            _move(mod, _total(sums.frame())[m], NEAR)
        return pd.DataFrame({"model": m, "centres": [mod.centres.ravel()]})

    ids = cells.sparkSession.createDataFrame([(m,) for m in specs], "model int")
    found = cells.select(*Z_FEATURES, "w", "h").crossJoin(F.broadcast(ids)).groupBy("model").applyInPandas(
        fit, "model int, centres array<double>").collect()
    centres = {r.model: np.array(r.centres).reshape(-1, 3) for r in found}
    return {m: KMeansModel(k=k, start=s, centres=centres[m]) for m, (k, s) in specs.items()}


def _with_cells(points: DataFrame, most: dict[str, int]) -> DataFrame:
    """Add cells of each point: for every name in ``most``, the smallest of the widths that gives about so many cells or fewer."""
    cell = lambda width: F.xxhash64(*(F.floor(F.col(z) / width) for z in Z_FEATURES))
    counts = points.agg(*(F.approx_count_distinct(cell(width)) for width in CELL_WIDTHS)).first()
    fit = {name: min((width for width, n in zip(CELL_WIDTHS, counts) if n <= limit), default=CELL_WIDTHS[0]) for name, limit in most.items()}
    return points.withColumns({name: cell(width) for name, width in fit.items()})


def _cells(points: DataFrame, cell: str = "cell", wider: str | None = None) -> DataFrame:
    """One weighted point per ``cell``, the mean of its points, with their extent and their cost around the mean.

    ``points`` may be cells themselves. The ``wider`` cell around each is kept as ``wider``.
    """
    own = "spread" in points.columns
    ends = {f"{end}{j}": F.col(f"{end}{j}" if own else z) for end in ("low", "high") for j, z in enumerate(Z_FEATURES)}
    squares = F.col("w") * sum(F.col(z) * F.col(z) for z in Z_FEATURES) + (F.col("spread") if own else F.lit(0.0))
    total = points.groupBy(F.col(cell).alias("cell")).agg(
        F.sum("w").alias("w"),
        *(F.sum(F.col("w") * F.col(z)).alias(f"s{j}") for j, z in enumerate(Z_FEATURES)),
        F.sum(squares).alias("squares"),
        *((F.min if name.startswith("low") else F.max)(value).alias(name) for name, value in ends.items()),
        *([F.min(wider).alias("wider")] if wider else []))
    around = F.col("squares") - sum(F.col(f"s{j}") * F.col(f"s{j}") for j in range(3)) / F.col("w")
    return total.select(
        "cell", "w", *((F.col(f"s{j}") / F.col("w")).alias(z) for j, z in enumerate(Z_FEATURES)),
        F.greatest(around, F.lit(0.0)).alias("spread"), F.col("cell").alias("h"), *ends, *(["wider"] if wider else []))


def _add_sums(fixed: list, moving: list, start: np.ndarray, centres: np.ndarray) -> list:
    """Both parts of a model's sums; the cost of the ``fixed`` one is carried from the centres at ``start`` to ``centres``."""
    both = {}
    for r in fixed:
        by = centres[r.cluster] - start[r.cluster]
        off = np.array([r.s0, r.s1, r.s2]) - r.w * start[r.cluster]
        both[r.cluster] = r.asDict() | {"cost": r.cost - 2 * float(by @ off) + r.w * float(by @ by)}
    for r in moving:
        if r.cluster not in both:
            both[r.cluster] = r.asDict()
            continue
        old = both[r.cluster]
        farther = r if r.far > old["far"] else Row(**old)
        both[r.cluster] = old | {name: old[name] + r[name] for name in ("w", "s0", "s1", "s2", "cost")} | {
            "far": farther.far, "f": farther.f}
    return [Row(**r) for r in both.values()]


def _settle_from_near(
    points: DataFrame, cells: DataFrame, models: dict[int, KMeansModel], max_iter: int, tol: float, first_reach: float,
) -> None:
    """Lloyd passes as in :func:`_settle`, for centres that hardly move.

    All points are looked at once. What can't change its cluster while centres stay within reach is summed, and the passes
    go on over the other points. Models whose centres leave their reach begin again from where they are, with a longer one.
    """
    reach = dict.fromkeys(models, first_reach)
    while start := _active(models, max_iter):
        sorted_cells = cells.mapInPandas(_cell_step(start, reach), f"{STEP_SCHEMA}, cell long, models binary").persist()
        split = F.broadcast(sorted_cells.where("cell IS NOT NULL").select("cell", "models"))
        sorted_points = points.join(split, "cell").mapInPandas(
            _point_step(start, reach), f"{STEP_SCHEMA}, points binary").persist()
        try:
            fixed = _collect_sums(sorted_cells.where("cell IS NULL").select(*STEP_COLUMNS).union(
                sorted_points.where("points IS NULL").select(*STEP_COLUMNS)))
            # Few points are left and passes are many, so a task per core does.
            moving = sorted_points.where("points IS NOT NULL").select("model", "points").coalesce(
                points.sparkSession.sparkContext.defaultParallelism)
            near = start
            while near:
                sums = _gather_sums(moving.mapInPandas(_open_step(near), STEP_SCHEMA))
                for m, centres in near.items():
                    _move(models[m], _add_sums(fixed.get(m, []), sums.get(m, []), start[m], centres), tol)
                near = {m: centres for m, centres in _active(models, max_iter).items()
                        if m in near and np.sqrt(((centres - start[m]) ** 2).sum(axis=1)).max() < reach[m] * (1 - 1e-6)}
        finally:
            sorted_points.unpersist()
            sorted_cells.unpersist()
        reach = {m: length * MORE_REACH if m in start else length for m, length in reach.items()}


def fit_many(
    points: DataFrame,
    ks: Sequence[int],
    starts: int = 10,
    seed: int = 42,
    max_iter: int = MAX_PASSES,
    tol: float = SETTLED,
) -> list[KMeansModel]:
    """Fit every (k, start) model on weighted z-points until its centres stop moving.

    A model is done when no centre moves by more than ``tol`` (so its labels are a stable
    partition: each point is nearest to the mean of its own cluster). A cluster that loses
    all points is moved to the point farthest from its centre. Fails when a model has not settled
    after ``max_iter`` passes, rather than return an unstable partition.
    """
    specs = {i: (k, s) for i, (k, s) in enumerate((k, s) for k in ks for s in range(starts))}
    n_points, tasks = points.count(), points.sparkSession.sparkContext.defaultParallelism
    if n_points <= MOST_CELLS:
        centres = _seed(points, specs, seed)
        models = {m: KMeansModel(k=k, start=s, centres=centres[m]) for m, (k, s) in specs.items()}
        _settle(points, models, max_iter, tol)
    else:
        many = n_points > 4 * MOST_FINE_CELLS
        points = _with_cells(points, {"cell": MOST_CELLS} | ({"fine": MOST_FINE_CELLS} if many else {}))
        fine = _cells(points, "fine", wider="cell").repartition(tasks).persist() if many else None
        cells = (_cells(fine, "wider") if many else _cells(points)).repartition(tasks).persist()
        try:
            models = _fit_on_cells(cells, specs, seed, min(max_iter, NEAR_PASSES))
            if many:
                near = fine.select(*Z_FEATURES, "w", "h", F.col("wider").alias("cell"))
                _settle_from_near(near, cells, models, min(max_iter, NEAR_PASSES), NEAR, REACH)
                for mod in models.values():
                    mod.converged, mod.iterations = False, 0
                _settle_from_near(points.drop("cell").withColumnRenamed("fine", "cell"), fine, models, max_iter, tol, FINE_REACH)
            else:
                _settle_from_near(points, cells, models, max_iter, tol, REACH)
        finally:
            cells.unpersist()
            if many:
                fine.unpersist()
    unsettled = [m for m in models.values() if not m.converged]
    if unsettled:
        raise RuntimeError(f"{len(unsettled)} of {len(models)} K-means models still move after {max_iter} passes")
    return list(models.values())


def best_per_k(models: Sequence[KMeansModel]) -> dict[int, KMeansModel]:
    """The lowest-cost model of each k."""
    best: dict[int, KMeansModel] = {}
    for m in models:
        if m.k not in best or m.cost < best[m.k].cost:
            best[m.k] = m
    return best


def ordered_centres(centres: np.ndarray) -> np.ndarray:
    """Centres sorted by latitude, then longitude, then power (all in z-space)."""
    order = np.lexsort((centres[:, 2], centres[:, 1], centres[:, 0]))
    return centres[order]


def nearest_centre(centres: np.ndarray, cols: Sequence[str] = Z_FEATURES) -> Column:
    """Index of the nearest centre (lowest index on a tie), as a native expression."""
    dists = [
        sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre))
        for centre in centres
    ]
    arr = F.array(*dists)
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def distinct_point_count(points: DataFrame) -> int:
    return points.count()


def fit_sites(
    standardized: DataFrame,
    k: int = 10,
    sweep: Sequence[int] = tuple(range(1, 15)),
    starts: int = 10,
    seed: int = 42,
    max_iter: int = MAX_PASSES,
) -> tuple[np.ndarray, dict[int, float]]:
    """Fit the sweep and the final k; return the final centres (ordered) and inertia per k.

    With no more distinct points than k, every distinct point is its own cluster.
    """
    points = weighted_points(standardized).persist()
    try:
        n_distinct = distinct_point_count(points)
        ks = sorted(set(sweep) | {k})
        fit_ks = [j for j in ks if j < n_distinct]
        best = best_per_k(fit_many(points, fit_ks, starts, seed, max_iter)) if fit_ks else {}
        inertia = {j: (best[j].cost if j in best else 0.0) for j in ks}
        if k < n_distinct:
            centres = best[k].centres
        else:
            centres = np.array([[r[c] for c in Z_FEATURES] for r in points.select(*Z_FEATURES).collect()]).reshape(-1, 3)
        return ordered_centres(centres), {j: inertia[j] for j in sweep}
    finally:
        points.unpersist()


def assign_clusters(standardized: DataFrame, centres: np.ndarray) -> DataFrame:
    """Stations labelled with the index of their nearest centre."""
    return standardized.withColumn("cluster", nearest_centre(centres))


def cluster_centers(labelled: DataFrame) -> DataFrame:
    """Per cluster: mean latitude, longitude and power of its members, and their count."""
    return labelled.groupBy("cluster").agg(
        F.avg("latitude").alias("latitude_centre"),
        F.avg("longitude").alias("longitude_centre"),
        F.avg("power_kw").alias("mean_power_kw"),
        F.count(F.lit(1)).alias("stations"),
    )


def _wkt(lon: str, lat: str) -> Column:
    return F.format_string("POINT (%s %s)", F.col(lon).cast("string"), F.col(lat).cast("string"))


def cluster_map_layer(labelled: DataFrame, centres: DataFrame) -> DataFrame:
    """One point table of labelled stations and centres with WKT geometry (EPSG:4326)."""
    stations = labelled.select(
        F.lit("station").alias("kind"), "cluster", "longitude", "latitude", "power_kw",
        _wkt("longitude", "latitude").alias("geometry"),
    )
    sites = centres.select(
        F.lit("centre").alias("kind"), "cluster",
        F.col("longitude_centre").alias("longitude"), F.col("latitude_centre").alias("latitude"),
        F.col("mean_power_kw").alias("power_kw"),
        _wkt("longitude_centre", "latitude_centre").alias("geometry"),
    )
    return stations.unionByName(sites)
