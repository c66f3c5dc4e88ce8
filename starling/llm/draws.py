"""Reproducible random draws as plain column expressions.

Every draw is a hash of a seed and of the row's own values, so a task that
runs again after an executor is lost repeats it exactly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.session import materialize

#: Steps a permuted index may walk before it lands in range.  The walked domain
#: has fewer than sqrt(n) + 1 surplus values, so longer walks do not occur.
WALK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def uniform(*parts: Column) -> Column:
    """A double in [0, 1) drawn from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / F.lit(float(1 << 53))


def permuted_index(index: Column, size: Column, *seed: Column) -> Column:
    """The place of ``index`` in a pseudorandom permutation of ``0 .. size - 1``.

    Four additive Feistel steps permute a grid of ``a * b >= size`` cells; an
    index that leaves the range is permuted again until it is back inside.
    """

    def once(x: Column, a: Column, b: Column) -> Column:
        start = F.struct(
            F.pmod(x, a).alias("p"), F.floor(x / a).cast("long").alias("q"), a.alias("a"), b.alias("b")
        )

        def step(s: Column, r: Column) -> Column:
            return F.struct(
                s["q"].alias("p"),
                F.pmod(s["p"] + F.pmod(F.xxhash64(s["q"], r, *seed), s["a"]), s["a"]).alias("q"),
                s["b"].alias("a"),
                s["a"].alias("b"),
            )

        steps = F.array(*[F.lit(r) for r in range(4)])
        return F.aggregate(steps, start, step, lambda s: s["q"] * s["a"] + s["p"])

    def walk(g: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(2), F.lit(WALK)),
            once(g["i"], g["a"], g["b"]),
            lambda x, _: F.when(x < g["n"], x).otherwise(once(x, g["a"], g["b"])),
        )

    n = size.cast("long")
    side = F.ceil(F.sqrt(n)).cast("long")
    grid = F.struct(
        index.cast("long").alias("i"), n.alias("n"), side.alias("a"), F.ceil(n / side).cast("long").alias("b")
    )
    return let(grid, walk)


def _log_factorial(x: Column) -> Column:
    """ln(x!), exact up to 20 and by Stirling's series beyond."""
    v = x.cast("double")
    series = (
        (v + 0.5) * F.ln(v) - v + 0.9189385332046727 + 1 / (12 * v) - 1 / (360 * v * v * v) + 1 / (1260 * F.pow(v, F.lit(5)))
    )
    return F.when(x <= 20, F.ln(F.factorial(x.cast("int")).cast("double"))).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(u: Column, good: Column, bad: Column, drawn: Column) -> Column:
    """How many of ``drawn`` items are good, drawn without replacement, at quantile ``u``.

    The distribution is summed from 12 standard deviations below the mean,
    which is beyond what a double can tell from zero.
    """

    def invert(g: Column) -> Column:
        total = g["good"] + g["bad"]
        mean = g["n"] * g["good"] / total
        spread = F.sqrt(mean * (g["bad"] / total) * ((total - g["n"]) / F.greatest(total - 1, F.lit(1)))) * 12 + 12
        low = F.greatest(F.lit(0).cast("long"), g["n"] - g["bad"], F.floor(mean - spread).cast("long"))
        high = F.least(g["n"], g["good"], F.ceil(mean + spread).cast("long"))

        def run(s: Column) -> Column:
            first = F.exp(
                _log_choose(g["good"], s["low"])
                + _log_choose(g["bad"], g["n"] - s["low"])
                - _log_choose(total, g["n"])
            )

            def step(a: Column, _: Column) -> Column:
                ratio = (g["good"] - a["x"]) * (g["n"] - a["x"]) / (
                    (a["x"] + 1).cast("double") * (g["bad"] - g["n"] + a["x"] + 1)
                )
                return F.when((a["rest"] < a["p"]) | (a["x"] >= s["high"]), a).otherwise(
                    F.struct(
                        (a["x"] + 1).alias("x"), (a["p"] * ratio).alias("p"), (a["rest"] - a["p"]).alias("rest")
                    )
                )

            start = F.struct(s["low"].alias("x"), first.alias("p"), g["u"].alias("rest"))
            return F.aggregate(F.sequence(s["low"], s["high"]), start, step, lambda a: a["x"])

        return let(F.struct(low.alias("low"), high.alias("high")), run)

    args = F.struct(
        u.alias("u"), good.cast("long").alias("good"), bad.cast("long").alias("bad"), drawn.cast("long").alias("n")
    )
    return F.when(drawn <= 0, F.lit(0).cast("long")).when(bad <= 0, drawn.cast("long")).otherwise(let(args, invert))


def _deal(room: Column, drawn: Column, *seed: Column) -> Column:
    """Split ``drawn`` items over places with ``room`` left each, as a draw without replacement."""
    start = F.struct(
        F.array().cast("array<long>").alias("got"),
        drawn.alias("n"),
        F.aggregate(room, F.lit(0).cast("long"), lambda a, x: a + x).alias("left"),
    )

    def step(s: Column, here: Column) -> Column:
        x = hypergeometric(uniform(F.size(s["got"]), *seed), here, s["left"] - here, s["n"])
        return let(
            x,
            lambda k: F.struct(
                F.concat(s["got"], F.array(k)).alias("got"), (s["n"] - k).alias("n"), (s["left"] - here).alias("left")
            ),
        )

    return F.aggregate(room, start, step, lambda s: s["got"])


def communication_matrix(root: DataFrame, n_parts: int, seed: int) -> DataFrame:
    """Draw how many items each part sends to each place, with exact row and column sums.

    ``root`` is one row: ``parts`` (array of ``(part, n)``) and ``room`` (array
    of places' sizes, the same total).  Returns ``(part, counts, starts)`` where
    ``starts`` counts what earlier parts send to the same place.  The parts are
    halved again and again, each half drawing its share without replacement, so
    the depth is the logarithm of their number and halves are independent.
    Each depth is worked out before the next is planned, since one plan for all
    of them takes the driver time and memory that grow with the table.
    """
    nodes = root.select("parts", "room", F.transform("room", lambda _: F.lit(0).cast("long")).alias("starts"))
    depth = max(0, n_parts - 1).bit_length()
    for level in range(depth):
        if level == depth // 2 and depth > 8:
            nodes = nodes.repartition(F.get("parts", F.lit(0))["part"])
        half = F.floor(F.size("parts") / 2).cast("int")
        left = F.slice("parts", F.lit(1), half)
        drawn = F.aggregate(left, F.lit(0).cast("long"), lambda a, x: a + x["n"])
        first = F.get("parts", F.lit(0))["part"]
        dealt = nodes.withColumn(
            "given", F.when(half > 0, _deal(F.col("room"), drawn, F.lit(seed), F.lit(level), first))
        )
        lower = F.struct(left.alias("parts"), F.col("given").alias("room"), F.col("starts").alias("starts"))
        upper = F.struct(
            F.slice("parts", half + 1, F.size("parts")).alias("parts"),
            F.zip_with("room", "given", lambda a, b: a - b).alias("room"),
            F.zip_with("starts", "given", lambda a, b: a + b).alias("starts"),
        )
        same = F.struct("parts", "room", "starts")
        nodes = materialize(
            dealt.select(
                F.explode(F.when(half > 0, F.array(lower, upper)).otherwise(F.array(same))).alias("node")
            ).select("node.*")
        )
    return nodes.where(F.size("parts") > 0).select(
        F.get("parts", F.lit(0))["part"].alias("part"), F.col("room").alias("counts"), "starts"
    )
