"""k-means of visited coordinates, for many histories at once.

Points are (longitude, latitude) in raw degrees, one per visit, Euclidean distance,
no scaling.  Visits at the same coordinates are first merged into one weighted point,
which keeps the result identical (a k-means centre is a weighted mean) while shrinking
the data to the distinct places a person visited.

Lloyd's algorithm runs as Spark jobs over all histories together, never collecting a
history into one task:

* the state is one small row per history holding its k centres (and the previous
  ones);
* each step joins the weighted points with their history's row, moves every point
  to its nearest centre (ties to the lower cluster number) and averages the clusters
  into new centres with fixed-width conditional sums, a hash aggregate that reduces
  map-side; the same pass counts points whose nearest centre changed;
* an empty cluster is re-seeded with the points farthest from their centres;
* the loop stops when no point's nearest centre changes, which is a converged
  partition: every cluster non-empty, each centre the mean of its points, each point
  no farther from its own centre than from any other.  The per-history state is
  written each step as a small table below the session's checkpoint folder, which
  cuts the lineage and survives executor loss, and the convergence counts are
  observed during that write; the points stay cached.

The state table has one row of k centres per history, so its size is known before
the loop starts.  When it fits ``broadcast_limit_bytes`` it is broadcast to the
points, which then never move during the iterations (this is always the case for
one pooled history).  Beyond that limit points and state are shuffled on (history,
salt) each step, where a history with more than ``points_per_task`` distinct points
spreads them over several salt buckets, so a history holding a large share of all
points never lands in a single task.

Initial centres are k distinct points per history picked by a seeded hash, so
results are repeatable.  Clusters are numbered 1..k by ascending centre longitude,
then latitude.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from wayline.streaming.common import shared_work_dir

log = logging.getLogger(__name__)

X, Y, W = "longitude", "latitude", "w"


def weighted_points(points: DataFrame, by: list[str]) -> DataFrame:
    """Distinct (longitude, latitude) per history with their visit counts."""
    return points.groupBy(*by, X, Y).agg(F.count("*").alias(W))


def groups_by_distinct_points(wpoints: DataFrame, by: list[str]) -> DataFrame:
    return wpoints.groupBy(*by).agg(F.count("*").alias("n_distinct_points"))


def _initial_centres(wpoints: DataFrame, by: list[str], k: int, seed: int) -> DataFrame:
    """k distinct points per history, picked by a seeded hash, as packed centres."""
    order = F.xxhash64(F.lit(seed), X, Y)
    w = Window.partitionBy(*by).orderBy(order, X, Y)
    seeds = (
        wpoints.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .select(*by, F.struct(F.col("_rn").cast("int").alias("cluster"),
                              F.col(X).alias("cx"), F.col(Y).alias("cy")).alias("_c"))
    )
    return seeds.groupBy(*by).agg(F.sort_array(F.collect_list("_c")).alias("_centres"))


def _nearest(centres: str, k: int) -> Column:
    """(squared distance, cluster) of the nearest centre; ties to the lower cluster."""
    cands = []
    for i in range(k):
        c = F.element_at(F.col(centres), i + 1)
        d = (F.col(X) - c["cx"]) ** 2 + (F.col(Y) - c["cy"]) ** 2
        cands.append(F.when(c["cx"].isNotNull(), F.struct(d.alias("d"), c["cluster"].alias("c"))))
    return F.least(*cands)


def _sum_exprs(k: int) -> tuple[list[Column], Column, Column]:
    """Fixed-width conditional sums of each cluster, and the packed centres and
    empty-cluster count computed from them."""
    sums = []
    for i in range(1, k + 1):
        hit = F.col("cluster") == i
        sums += [
            F.sum(F.when(hit, F.col(W))).alias(f"_w{i}"),
            F.sum(F.when(hit, F.col(W) * F.col(X))).alias(f"_x{i}"),
            F.sum(F.when(hit, F.col(W) * F.col(Y))).alias(f"_y{i}"),
        ]
    centres = F.array(*[
        F.struct(F.lit(i).alias("cluster"),
                 (F.col(f"_x{i}") / F.col(f"_w{i}")).alias("cx"),
                 (F.col(f"_y{i}") / F.col(f"_w{i}")).alias("cy"))
        for i in range(1, k + 1)])
    empty = F.size(F.filter(centres, lambda c: c["cx"].isNull()))
    return sums, centres.alias("_centres"), empty.alias("_empty")


class _StepExprs:
    """The column expressions of a Lloyd step, built once per fit and reused by
    every iteration (building them is the costly part of planning a step)."""

    def __init__(self, k: int):
        now, before = _nearest("_centres", k), _nearest("_prev", k)
        self.k = k
        self.nearest = now
        self.cluster = now["c"].alias("cluster")
        self.distance = now["d"].alias("_dist")
        self.moved = (before.isNull() | (before["c"] != now["c"])).alias("_moved")
        self.n_moved = F.count_if("_moved").alias("_n_moved")
        self.sums, self.centres, self.empty = _sum_exprs(k)
        # The centres a step started from, carried through its aggregate as
        # fixed-width columns (equal on every row of a history), become the next
        # state's previous centres without a second join.
        self.carry = []
        for j in range(1, k + 1):
            c = F.element_at(F.col("_centres"), j)
            self.carry += [F.max(c["cx"]).alias(f"_px{j}"), F.max(c["cy"]).alias(f"_py{j}")]
        self.carried = F.array(*[
            F.struct(F.lit(j).alias("cluster"), F.col(f"_px{j}").alias("cx"),
                     F.col(f"_py{j}").alias("cy"))
            for j in range(1, k + 1)]).alias("_prev")


def _packed_sums(assigned: DataFrame, by: list[str], ex: _StepExprs,
                 extra: list[Column]) -> DataFrame:
    """Per history, weighted coordinate sums of each cluster as fixed-width columns
    (a hash aggregate that reduces map-side), turned into the packed centres."""
    agg = assigned.groupBy(*by).agg(*ex.sums, *extra)
    keep = [c for c in agg.columns if not c.startswith(("_w", "_x", "_y"))]
    return agg.select(*keep, ex.centres, ex.empty)


# Bytes of one state row per centre (cluster, two coordinates, struct and array
# overhead, current and previous centres) and per history key.
_STATE_BYTES_PER_CENTRE = 2 * 40
_STATE_BYTES_PER_KEY = 64
# Largest heavy-history table (history key and salt count per row) to broadcast.
_HEAVY_LIMIT_BYTES = 64 << 20


class _StateJoin:
    """How the per-history state meets the points.

    ``small``: the state was checked small enough to broadcast, and the points stay
    where they are.  Otherwise both sides are shuffled on (history, salt): histories
    with many distinct points hash them into several salt buckets, listed in
    ``heavy`` (by..., _salts), a table bounded by the total number of points over
    the bucket size and broadcast after a size check.  Each step replicates only
    those histories' state rows over their buckets, so no task receives more than
    about one bucket of a heavy history's points.
    """

    def __init__(self, by: list[str], small: bool, heavy: DataFrame | None = None):
        self.by, self.small, self.heavy = by, small, heavy

    def _expanded(self, state: DataFrame) -> DataFrame:
        if self.heavy is None:
            return state.withColumn("_salt", F.lit(0))
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        return (state.join(F.broadcast(self.heavy), self.by, "left")
                .withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
                .drop("_salts"))

    def points(self, df: DataFrame, state: DataFrame) -> DataFrame:
        """Join state to the (cached) points."""
        if self.small:
            return df.join(F.broadcast(state), self.by)
        return df.join(self._expanded(state), [*self.by, "_salt"])

    def histories(self, df: DataFrame, state: DataFrame) -> DataFrame:
        """Join two per-history tables."""
        return df.join(F.broadcast(state) if self.small else state, self.by)


def _salted_points(eligible: DataFrame, sizes: DataFrame, by: list[str], k: int,
                   points_per_task: int) -> tuple[DataFrame, DataFrame | None]:
    """Tag the points with their salt bucket and cache them; returns them and the
    heavy table (None when no history needs more than one bucket)."""
    spark = eligible.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = F.col("n_distinct_points")
    heavy = sizes.filter((n >= k) & (n > points_per_task)).select(
        *by, F.least(F.ceil(n / F.lit(points_per_task)), F.lit(n_parts)).cast("int")
        .alias("_salts"))
    n_heavy = heavy.count()
    if n_heavy * (_STATE_BYTES_PER_KEY * len(by) + 8) > _HEAVY_LIMIT_BYTES:
        log.warning("%d heavy histories are too many to broadcast their salt counts; "
                    "they are not salted", n_heavy)
        heavy = None
    elif n_heavy == 0:
        heavy = None
    if heavy is None:
        salted = eligible.withColumn("_salt", F.lit(0))
    else:
        salted = (eligible.join(F.broadcast(heavy), by, "left")
                  .withColumn("_salt", F.pmod(F.xxhash64(X, Y),
                                              F.coalesce(F.col("_salts"), F.lit(1))))
                  .drop("_salts"))
    return salted.persist(StorageLevel.MEMORY_AND_DISK), heavy


def _assign(wpoints: DataFrame, packed: DataFrame, by: list[str], ex: _StepExprs,
            sj: _StateJoin) -> DataFrame:
    return sj.points(wpoints, packed.select(*by, "_centres")).select(
        *by, X, Y, W, ex.cluster, ex.distance)


def _step(wpoints: DataFrame, packed: DataFrame, by: list[str], ex: _StepExprs,
          sj: _StateJoin) -> DataFrame:
    """One Lloyd step: assign to the current centres, average into new ones.

    Also counts points whose nearest centre differs between the previous and the
    current centres; zero means the assignment is stable (converged).
    """
    joined = sj.points(wpoints, packed.select(*by, "_centres", "_prev"))
    assigned = joined.select(*by, X, Y, W, ex.cluster, ex.moved, "_centres")
    nxt = _packed_sums(assigned, by, ex, [ex.n_moved, *ex.carry])
    return nxt.select(*by, "_centres", ex.carried, "_empty", "_n_moved")


def _reseed_empty(assignment: DataFrame, by: list[str], k: int) -> DataFrame:
    """Move the farthest points of histories with empty clusters into those clusters."""
    present = assignment.groupBy(*by).agg(
        F.array_except(F.sequence(F.lit(1), F.lit(k)),
                       F.collect_set("cluster")).alias("_missing"))
    far = Window.partitionBy(*by).orderBy(F.desc("_dist"), X, Y)
    # A literal limit lets Spark keep only the k farthest points per history in
    # each partition before the shuffle.
    farthest = assignment.withColumn("_far", F.row_number().over(far)).filter(
        F.col("_far") <= k)
    moves = (
        farthest.join(present, by)
        .filter(F.col("_far") <= F.size("_missing"))
        .select(*by, X, Y, F.element_at(F.col("_missing"), F.col("_far")).alias("_moved"))
    )
    return (
        assignment.join(moves, [*by, X, Y], "left")
        .withColumn("cluster", F.coalesce(F.col("_moved"), F.col("cluster")))
        .drop("_moved")
    )


def _save(df: DataFrame, folder: str, *metrics: Column) -> tuple[DataFrame, dict]:
    """Write ``df`` as a table in ``folder`` and read it back, which cuts the lineage
    durably; ``metrics`` are computed during that same write."""
    observation = Observation() if metrics else None
    if observation is not None:
        df = df.observe(observation, *metrics)
    df.write.mode("errorifexists").parquet(folder)
    saved = df.sparkSession.read.schema(df.schema).parquet(folder)
    return saved, (observation.get if observation is not None else {})


def fit_kmeans(
    points: DataFrame,
    by: list[str],
    k: int = 5,
    seed: int = 123,
    max_iter: int = 10_000,
    broadcast_limit_bytes: int = 64 << 20,
    points_per_task: int = 1_000_000,
) -> tuple[DataFrame, DataFrame]:
    """Cluster every history of ``points`` (columns by..., longitude, latitude).

    Histories with fewer than k distinct points are not clustered; they are returned
    in the second frame (by..., n_distinct_points).  The first frame is the final
    assignment of distinct weighted points (by..., longitude, latitude, w, cluster),
    clusters numbered 1..k by centre longitude then latitude.  It is always a converged
    one: a fit that still changes after ``max_iter`` iterations raises an error.
    """
    wpoints = weighted_points(points, by).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = groups_by_distinct_points(wpoints, by)
    too_small = sizes.filter(F.col("n_distinct_points") < k)
    eligible = wpoints.join(sizes.filter(F.col("n_distinct_points") >= k).select(*by), by,
                            "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
    work = shared_work_dir(points.sparkSession, "kmeans")
    ex = _StepExprs(k)
    no_prev = F.lit(None).cast("array<struct<cluster:int,cx:double,cy:double>>")
    packed, seeded = _save(_initial_centres(eligible, by, k, seed).withColumn("_prev", no_prev),
                           f"{work}/state-0", F.count("*").alias("n"))
    n_histories = seeded["n"]
    state_bytes = n_histories * (_STATE_BYTES_PER_KEY * len(by) + _STATE_BYTES_PER_CENTRE * k)
    small = state_bytes <= broadcast_limit_bytes
    log.info("k-means over %d histories; state of about %d bytes is %s", n_histories,
             state_bytes, "broadcast" if small else "shuffled")
    unsalted = eligible
    if small:
        sj = _StateJoin(by, True)
    else:
        eligible, heavy = _salted_points(unsalted, sizes, by, k, points_per_task)
        if heavy is not None:
            heavy, _ = _save(heavy, f"{work}/heavy")
        sj = _StateJoin(by, False, heavy)
    moved = F.sum("_n_moved").alias("moved")
    empty = F.count_if(F.col("_empty") > 0).alias("empty")
    converged = False
    for iteration in range(1, max_iter + 1):
        packed, stats = _save(_step(eligible, packed, by, ex, sj),
                              f"{work}/state-{iteration}", moved, empty)
        if stats["empty"]:
            assignment = _reseed_empty(_assign(eligible, packed, by, ex, sj), by, k)
            reseeded = _packed_sums(assignment, by, ex, [])
            prev = packed.select(*by, F.col("_centres").alias("_prev"))
            packed, _ = _save(sj.histories(reseeded, prev),
                              f"{work}/state-{iteration}-reseeded")
            continue
        if not stats["moved"]:
            converged = True
            log.info("k-means converged after %d iterations", iteration)
            break
    if not converged:
        raise RuntimeError(f"k-means did not converge in {max_iter} iterations")
    labels = packed.select(*by, F.array_sort(F.transform(
        "_centres", lambda c: F.struct(c["cx"].alias("cx"), c["cy"].alias("cy"),
                                       c["cluster"].alias("cluster")))).alias("_order"),
        "_centres")
    rank = F.array_position(F.transform("_order", lambda c: c["cluster"]), F.col("cluster"))
    final = (
        sj.points(eligible, labels)
        .select(*by, X, Y, W, ex.cluster, "_order")
        .select(*by, X, Y, W, rank.cast("int").alias("cluster"))
    )
    final, _ = _save(final, f"{work}/assignment")
    # Saved while the weighted points are still cached; a lazy frame would re-read them.
    too_small, _ = _save(too_small, f"{work}/too_small")
    eligible.unpersist()
    unsalted.unpersist()
    wpoints.unpersist()
    return final, too_small


def cluster_summary(assignment: DataFrame, by: list[str]) -> DataFrame:
    """Centre and visit count of each cluster."""
    return assignment.groupBy(*by, "cluster").agg(
        (F.sum(F.col(W) * F.col(X)) / F.sum(W)).alias("centre_longitude"),
        (F.sum(F.col(W) * F.col(Y)) / F.sum(W)).alias("centre_latitude"),
        F.sum(W).cast("long").alias("n_visits"),
    )


def label_points(points: DataFrame, assignment: DataFrame, by: list[str]) -> DataFrame:
    """Attach each point's cluster; points of unclustered histories are dropped."""
    return points.join(assignment.select(*by, X, Y, "cluster"), [*by, X, Y])
