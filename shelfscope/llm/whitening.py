"""Whitening of embeddings whose statistics are exact, so reruns and other clusters give the same axes.

Vectors of whole numbers are summed without rounding, which makes the scatter
matrix an exact integer matrix. Its characteristic polynomial is worked out
modulo many primes (reduction to Hessenberg form) and put together by the
Chinese remainder theorem. All of its roots are real, so the sign changes of
the polynomial moved by t count the eigenvalues above t: bisection finds each
one to any precision, equal ones included. Solving with the nearly singular
matrix (inverse iteration, 60 digits) then gives the axes.

The rows stay in Spark; only the matrix, one entry per pair of dimensions,
comes to the driver. The polynomial's cost grows with the fourth power of the
dimension: about a second for 64 dimensions, minutes for 256.
"""

from __future__ import annotations

import functools
import math
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.common import read_table
from shelfscope.session import materialize

DIGITS = 60                                          # of the eigenvalues and of inverse iteration
LIMB = 20                                            # products of two 20-bit limbs add up exactly in a double
STEP = 1 << 12
LOW = 1 << 60


def matrix(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists of longs as an array of rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def exact_products(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of longs as Python integers, by exact products of 20-bit limbs."""
    limbs, rest = [], rows
    while True:
        if (np.abs(rest) < 1 << LIMB).all():
            limbs.append(rest.astype(float))
            break
        limbs.append((rest & ((1 << LIMB) - 1)).astype(float))
        rest = rest >> LIMB
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Count n, sums S and the exact matrix ``n * sum(x x') - S S'`` of the column ``x`` of longs."""
    def run(batches):
        total = 0
        for batch in batches:
            rows = matrix(batch.column(0))
            for at in range(0, len(rows), STEP):
                part = rows[at:at + STEP]
                total = total + exact_products(np.column_stack([part, np.ones(len(part), np.int64)]))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = total[i, j]
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(list(values // LOW), pa.decimal128(38, 0)),
                 pa.array(list(values % LOW), pa.int64())], names=["i", "j", "high", "low"])

    parts = vectors.select("x").mapInArrow(run, "i int, j int, high decimal(38,0), low long")
    cells = parts.groupBy("i", "j").agg(F.sum("high"), F.sum(F.col("low").cast("decimal(28,0)"))).collect()
    size = max((c.j for c in cells), default=0)
    full = np.zeros((size + 1,) * 2, object)
    for i, j, high, low in cells:
        full[i, j] = full[j, i] = int(high) * LOW + int(low)
    count, sums = full[size, size], full[:size, size]
    return count, sums, count * full[:size, :size] - np.outer(sums, sums)


def primes(product: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``product``."""
    def is_prime(n):                                 # Miller-Rabin with these bases is exact below 2^31
        odd, twos = n - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        return all(pow(a, odd, n) == 1 or any(pow(a, odd << k, n) == n - 1 for k in range(twos)) for a in (2, 3, 5, 7))

    found, n = [], (1 << 31) - 1
    while math.prod(found) <= product:
        if is_prime(n):
            found.append(n)
        n -= 2
    return found


def hessenberg(m: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Reduce ``m[k]`` modulo ``p[k]`` to Hessenberg form by similar matrices, all primes at once."""
    each = np.arange(len(p))
    q = p[:, None, None]
    for k in range(m.shape[1] - 2):
        pivot = k + 1 + np.argmax(m[:, k + 1:, k] != 0, axis=1)
        m[each, k + 1], m[each, pivot] = m[each, pivot], m[each, k + 1]
        m[each, :, k + 1], m[each, :, pivot] = m[each, :, pivot], m[each, :, k + 1]
        inverse = np.array([pow(int(v), -1, int(n)) if v else 0 for v, n in zip(m[:, k + 1, k], p)])
        factor = m[:, k + 2:, k] * inverse[:, None] % p[:, None]
        m[:, k + 2:] = (m[:, k + 2:] - factor[:, :, None] * m[:, k + 1, None] % q) % q
        m[:, :, k + 1] = (m[:, :, k + 1] + (m[:, :, k + 2:] * factor[:, None] % q).sum(axis=2)) % p[:, None]
    return m


def characteristic_polynomial(a: np.ndarray) -> list[int]:
    """Coefficients of ``det(x - a)``, constant first, for a symmetric integer matrix without negative eigenvalues."""
    size = len(a)
    bound = (2 + sum(a.diagonal()) // size) ** size          # above the sum of all coefficients' sizes
    p = np.array(primes(2 * bound), np.int64)
    h = hessenberg(np.stack([(a % int(n)).astype(np.int64) for n in p]), p)
    q = p[:, None]
    poly = np.zeros((size + 1, len(p), size + 1), np.int64)  # of the leading blocks, one after the other
    poly[0, :, 0] = 1
    for m in range(1, size + 1):
        now = -h[:, m - 1, m - 1, None] * poly[m - 1] % q
        now[:, 1:] += poly[m - 1, :, :-1]
        below = np.ones(len(p), np.int64)
        for i in range(m - 1, 0, -1):
            below = below * h[:, i, i - 1] % p
            now -= (h[:, i - 1, m - 1] * below % p)[:, None] * poly[i - 1] % q
        poly[m] = now % q
    whole = math.prod(int(n) for n in p)
    weights = [whole // int(n) * pow(whole // int(n), -1, int(n)) for n in p]
    found = [sum(w * int(r) for w, r in zip(weights, column)) % whole for column in poly[size].T]
    return [c - whole if 2 * c > whole else c for c in found]


def largest_roots(poly: list[int], most: int) -> list[Decimal]:
    """The ``most`` largest positive roots of a polynomial with real roots only, repeated ones included."""
    size = len(poly) - 1
    limit = 1 << max(1, abs(poly[-2]).bit_length())          # no root exceeds the sum of all
    extra = max(0, math.ceil(DIGITS * math.log2(10)) - limit.bit_length() + 1)
    scaled = [c << extra * (size - k) for k, c in enumerate(poly)]      # roots times 2^extra, searched as integers

    @functools.cache
    def above(t: int) -> int:
        """How many roots exceed t: sign changes of the polynomial moved by t."""
        moved = list(scaled)
        for start in range(size):
            for k in range(size - 1, start - 1, -1):
                moved[k] += t * moved[k + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def exceeds(t: int, least: int) -> bool:
        """Whether the only root in reach lies above t; ``least`` roots lie above all of its reach."""
        value = functools.reduce(lambda v, c: v * t + c, reversed(scaled))
        return value != 0 and (value < 0) != (least % 2 == 1)

    found = []
    for place in range(min(most, above(0))):
        low, high = 0, limit << extra
        while high - low > 1 and above(low) - above(high) != 1:      # isolate the root, unless it is a repeated one
            middle = (low + high) // 2
            low, high = (middle, high) if above(middle) > place else (low, middle)
        least = above(high)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if exceeds(middle, least) else (low, middle)
        with localcontext(prec=2 * DIGITS):
            found.append(Decimal(high) / (1 << extra))
    return found


def eigenvectors(a: np.ndarray, values: list[Decimal]) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix for its given eigenvalues, as rows."""
    size, found = len(a), []
    tiny = Decimal(10) ** -(2 * DIGITS)
    with localcontext(prec=DIGITS + 20):
        exact = np.array([[Decimal(int(v)) for v in row] for row in a], object).reshape(size, size)
        for place, value in enumerate(values):
            m = exact - np.diag([value] * size)
            start = np.random.default_rng(place).integers(1, 1000, size)
            v = np.array([Decimal(int(s)) for s in start], object)
            order = np.arange(size)
            for k in range(size):                    # elimination with row exchanges; factors stay below the diagonal
                pivot = k + int(np.argmax(np.abs(m[k:, k])))
                m[[k, pivot]], order[[k, pivot]] = m[[pivot, k]], order[[pivot, k]]
                if m[k, k] == 0:
                    m[k, k] = tiny * value
                m[k + 1:, k] = m[k + 1:, k] / m[k, k]
                m[k + 1:, k + 1:] = m[k + 1:, k + 1:] - np.outer(m[k + 1:, k], m[k, k + 1:])
            for _ in range(3):
                v = v[order]
                for k in range(size):
                    v[k + 1:] = v[k + 1:] - m[k + 1:, k] * v[k]
                for k in reversed(range(size)):
                    v[k] = v[k] / m[k, k]
                    v[:k] = v[:k] - m[:k, k] * v[k]
                for other in found + found:          # matters for equal eigenvalues only
                    v = v - other * (other @ v)
                v = v / (v @ v).sqrt()
            found.append(v)
    return np.array([[float(e) for e in v] for v in found]).reshape(len(found), size)


def deviations(rows: np.ndarray, count: int, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``count * x - sums`` of every row as doubles, and the exact sum of its squares."""
    centre = np.array([int(s) // count for s in sums], object)
    near = rows.astype(object) - centre if np.abs(rows).max(initial=0) > 1 << 61 else rows - centre.astype(np.int64)
    rest = sums - count * centre
    most = count * (int(np.abs(near).max(initial=0)) + 1)
    if rows.shape[1] * most ** 2 < 1 << 63:
        away = near * count - rest.astype(np.int64)
        return away.astype(float), (away * away).sum(axis=1)
    away = near.astype(object) * count - rest
    return away.astype(float), (away * away).sum(axis=1)


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """Coordinates of every vector along the main axes, scaled to variance one.

    ``vectors`` has an id ``vec_id`` and ``x``, an array of longs. Mean and
    covariance (divisor n) are those of the distinct vectors, so repeated rows
    carry no extra weight. Returns, per row and axis: ``vec_id``,
    ``component`` (from 1, by falling eigenvalue), ``n`` (distinct vectors),
    ``deviation`` (exact sum over dimensions of ``(n*x - S)^2``, a decimal, NULL
    beyond 38 digits), ``whitened``, ``explained`` (the axis' share of all
    variance) and ``identity_error`` (largest entry by which the covariance of
    the whitened distinct vectors differs from the identity).

    Vectors that are NULL, hold a NULL or are of another length than most (the
    shorter on ties) are left out. Axes without any variance are left out too, so a table of
    equal vectors, like an empty one, gives no rows. Extra columns are ignored.
    """
    valid = vectors.select("vec_id", "x").where("x is not null and size(x) > 0 and not exists(x, e -> e is null)")
    lengths = valid.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    valid = valid.where(F.size("x") == (lengths[0] if lengths else 0))
    distinct = materialize(valid.select("x").distinct())
    count, sums, exact = scatter(distinct)
    trace = sum(exact.diagonal())
    values = largest_roots(characteristic_polynomial(exact), components) if trace else []
    axes = eigenvectors(exact, values) / np.sqrt([[float(v)] for v in values]) if values else np.zeros((0, len(sums)))
    explained = np.array([float(v / trace) for v in values])
    found = len(values)

    def spread(batches):
        total = np.zeros((found + 1, found + 1))
        for batch in batches:
            if batch.num_rows:
                white = deviations(matrix(batch.column(0)), count, sums)[0] @ axes.T
                white = np.column_stack([white, np.ones(len(white))])
                total += white.T @ white
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], names=["i", "j", "v"])

    error = 0.0
    if found:
        cells = distinct.mapInArrow(spread, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
        total = np.zeros((found + 1, found + 1))
        for c in cells:
            total[c.i, c.j] = c.v
        mean = total[found, :found] / count
        error = float(np.abs(total[:found, :found] / count - np.outer(mean, mean) - np.eye(found)).max())

    def project(batches):
        for batch in batches:
            if not (batch.num_rows and found):
                continue
            away, squares = deviations(matrix(batch.column(1)), count, sums)
            rows = len(away)
            exact_squares = pa.array([s if s < 10 ** 38 else None for s in squares.tolist()], pa.decimal128(38, 0))
            at = pa.array(np.repeat(np.arange(rows), found))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(at), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * found, count)), exact_squares.take(at), pa.array((away @ axes.T).ravel()),
                pa.array(np.tile(explained, rows)), pa.array(np.full(rows * found, error))], names=names)

    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    return valid.mapInArrow(project, f"vec_id {valid.schema['vec_id'].dataType.simpleString()}, component int, n long, "
                                     "deviation decimal(38,0), whitened double, explained double, identity_error double")


def whole_numbers(embedding, scale: int = 64, offset: int = 1_000_000):
    """An array of floats as longs: ``floor(scale * c) + offset``. NULL if an entry is NULL, not finite or beyond a long."""
    numbers = F.transform(embedding, lambda c: F.when(F.abs(c.cast("double")) * scale < 2.0 ** 62,
                                                      F.floor(c.cast("double") * scale).cast("long") + offset))
    return F.when(~F.exists(numbers, lambda x: x.isNull()), numbers)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, from its entries in 64ths."""
    table = read_table(spark, folder, "embeddings")
    found = whiten(table.select("vec_id", whole_numbers(F.col("embedding")).alias("x")), components=16)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))
