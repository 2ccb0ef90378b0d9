"""Whitening of embeddings from exact second moments.

Entries are put on a grid of 1/256.  The distinct grid vectors are the fit list.
Each dimension of a block of them is shifted to start at 0 and cut into bit planes,
one bit for each vector, packed into 64-bit words.  The number of common bits of two
planes, weighted by their places, adds up to the exact sum of products of two
dimensions.  Sums are centred as whole numbers, so nothing cancels, before the
covariance becomes doubles and is split into components.

Vectors that are null, empty, or hold a null or non-finite entry are left out, and so
are those of another length than most of the fit list (the longer, at a tie).  Grid
values beyond a 64-bit integer take its nearest value.  Repeated vectors count once in
the fit and are all whitened.  Components without variance are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.text import map_texts, stage

GRID = 256  # steps in a unit
BLOCK = 16_384  # vectors in a block
LIMB = 40  # bits of a sum that one column carries, so that many can be added in a long


def on_grid(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their grid vectors) of the usable rows of each length."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
        values = flat.to_numpy(zero_copy_only=False).reshape(-1, size)  # null becomes NaN
        fine = np.isfinite(values).all(1)
        with np.errstate(over="ignore"):
            grid = np.floor(values[fine] * GRID)
        top = 2.0 ** 63
        x = np.where(grid >= top, 0, np.maximum(grid, -top)).astype(np.int64)
        yield rows[fine], np.where(grid >= top, np.iinfo(np.int64).max, x)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """(size, x): each distinct grid vector once, as its bytes in the narrowest of 2, 4 or 8 an entry."""
    def run(batches):
        for batch in batches:
            for _, x in on_grid(batch.column(0)):
                need = np.maximum(x.max(1), ~x.min(1))
                for kind, low, high in ((np.int16, 0, 2 ** 15), (np.int32, 2 ** 15, 2 ** 31), (np.int64, 2 ** 31, None)):
                    part = x[(need >= low) & (need < high if high else True)].astype(kind)
                    yield [(x.shape[1], row.tobytes()) for row in part]

    return map_texts(vectors, "size int, x binary", run).distinct()


def unpack(packed: list[bytes], size: int) -> np.ndarray:
    out = np.empty((len(packed), size), np.int64)
    for row, data in enumerate(packed):
        out[row] = np.frombuffer(data, f"<i{len(data) // size}")
    return out


def products(x: np.ndarray) -> np.ndarray:
    """The exact sum over rows of the product of every two columns, as Python integers."""
    low = x.min(0)
    above = x.view(np.uint64) - low.view(np.uint64)  # right even where the difference passes 63 bits
    planes, owner, place = [], [], []
    for column, top in enumerate(above.max(0)):
        for bit in range(int(top).bit_length()):
            planes.append(np.packbits(((above[:, column] >> np.uint64(bit)) & np.uint64(1)).astype(bool)))
            owner.append(column)
            place.append(bit)
    rows, size = x.shape
    low = low.astype(object)
    total, sums = np.zeros((size, size), object), np.zeros(size, object)
    if planes:
        padded = np.zeros((len(planes), -(-rows // 64) * 8), np.uint8)
        padded[:, :len(planes[0])] = planes
        words = padded.view(np.uint64)
        common = np.array([np.bitwise_count(words & plane).sum(1, dtype=np.int64) for plane in words])
        # Longs hold the weighted counts unless values are very large.
        kind = np.int64 if 2 * max(place) + rows.bit_length() + 12 < 63 else object
        weight = np.array([1 << bit for bit in place], object).astype(kind)
        weighted = common.astype(kind) * weight[:, None] * weight
        used, first = np.unique(owner, return_index=True)
        total[np.ix_(used, used)] = np.add.reduceat(np.add.reduceat(weighted, first, 0), first, 1).astype(object)
        sums[used] = np.add.reduceat(common.diagonal().astype(kind) * weight, first).astype(object)
    return total + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)


@dataclass
class Whitening:
    """What a fit list of ``n`` vectors has in common: sums, components and how much each explains."""
    n: int
    sums: list[int]
    directions: np.ndarray  # one component a column, by falling variance
    variances: np.ndarray
    total: float

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Exact squared distances of n * x from the sums, and the whitened vectors."""
        largest = max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0))), *map(abs, self.sums))
        kind = np.int64 if x.shape[1] * (2 * self.n * largest) ** 2 < 2 ** 63 else object
        apart = x.astype(kind) * self.n - np.array(self.sums, kind)
        scale = np.where(self.variances > 0, np.sqrt(self.variances), np.nan)
        return (apart * apart).sum(1).tolist(), (apart / self.n).astype(np.float64) @ self.directions / scale


def fit(fit_list: DataFrame, size: int, components: int) -> Whitening:
    """The whitening of a list of distinct vectors, all of ``size`` entries."""
    def run(batches):
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                x = unpack(batch.column(0).slice(start, BLOCK).to_pylist(), size)
                total += products(np.hstack([x, np.ones((len(x), 1), np.int64)]))  # products with 1 are sums
        limbs = lambda v: [(v >> LIMB * k) & ((1 << LIMB) - 1) for k in range(3)] + [v >> LIMB * 3]
        yield [(i, j, *limbs(int(total[i, j]))) for i in range(size + 1) for j in range(i + 1)]

    parts = [f"p{k}" for k in range(4)]
    added = map_texts(fit_list.select("x"), "i int, j int, " + ", ".join(f"{p} long" for p in parts), run)
    moments = np.zeros((size + 1, size + 1), object)
    for i, j, *limbs in added.groupBy("i", "j").agg(*[F.sum(p) for p in parts]).collect():  # (size + 1)^2 / 2 rows
        moments[i, j] = moments[j, i] = sum(v << LIMB * k for k, v in enumerate(limbs))
    n, sums = moments[size, size], moments[:size, size]
    centred = n * moments[:size, :size] - np.outer(sums, sums)
    covariance = np.array([[v / n ** 2 for v in row] for row in centred], np.float64)
    variances, directions = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    variances = np.where(variances > total * size * np.finfo(float).eps, variances, 0.0)
    return Whitening(n, sums.tolist(), directions[:, ::-1][:, :components], variances[::-1][:components], total)


def identity_error(fit_list: DataFrame, size: int, model: Whitening) -> float | None:
    """How far the covariance of the whitened fit list is from the identity, at most."""
    used = [k for k, v in enumerate(model.variances) if v > 0]
    if not used:
        return None

    def run(batches):
        for batch in batches:
            yield list(map(tuple, model.apply(unpack(batch.column(0).to_pylist(), size))[1][:, used].tolist()))

    names = [f"w{k}" for k in used]
    white = map_texts(fit_list.select("x"), ", ".join(f"{w} double" for w in names), run)
    pairs = [(a, b) for a in names for b in names if a <= b]
    found = white.agg(*[F.covar_pop(a, b) for a, b in pairs]).first()
    return max(abs(v - (a == b)) for v, (a, b) in zip(found, pairs))


def whiten(vectors: DataFrame, components: int = 4) -> DataFrame:
    """A row for each usable vector and component.

    ``vectors`` has vec_id and embedding.  Returns vec_id, component (from 1), n,
    deviation (decimal(38,0): the exact sum over entries of (n x - sum)^2,
    null beyond 38 digits), whitened,
    explained (the component's share of all variance) and identity_error.
    """
    ddl = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    fit_list = stage(distinct_vectors(vectors.select("embedding")), "fit-list")
    sizes = fit_list.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], ddl)
    size, fit_list = sizes["size"], fit_list.where(F.col("size") == sizes["size"])
    model = fit(fit_list, size, components)
    error = identity_error(fit_list, size, model)
    explained = [v / model.total if model.total else None for v in model.variances.tolist()]

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for rows, x in on_grid(batch.column(1)):
                if x.shape[1] == size:
                    deviations, white = model.apply(x)
                    white = [[None if v != v else v for v in row] for row in white.tolist()]
                    yield [(i, k + 1, model.n, Decimal(d) if d < 10 ** 38 else None, w, explained[k], error)
                           for i, d, row in zip(ids.take(pa.array(rows)).to_pylist(), deviations, white) for k, w in enumerate(row)]

    return map_texts(vectors.select("vec_id", "embedding"), ddl, run)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The first four whitened components of every vector of ``embeddings``."""
    rows = whiten(spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet"))
    return rows.withColumn("deviation", F.col("deviation").try_cast("long"))
