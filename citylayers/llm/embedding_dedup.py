"""Near-duplicate embeddings by range search over a pruned neighbour graph.

Vectors are dealt to overlapping shards around sampled centres.  Every shard links its members to
a few near and diverse neighbours (robust pruning); the lists of all shards are united.  From a
shard's medoid, a greedy search walks towards each vector and then spreads to everything within
range.  Found pairs carry their exact cosine, and a sample of vectors is compared with all
others to measure recall; too low a recall deals the vectors to more shards each.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylayers.llm.components import connected_components, saved

SHARD_ROWS = 1_500
MAX_CENTRES = 20_000
DEGREE = 16
CANDIDATES = 40
BEAM = 24
#: How far below the threshold the search still spreads from one vector to the next.
SLACK = 0.1
AUDITED = 400


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(id, copies, unit) per distinct usable vector, with its smallest id and its length made 1.

    Null, empty and zero vectors and those with null or non-finite components are left out.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>").alias("vector")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    usable = vectors.select(F.col(f"`{id_column}`").alias("id"), vector).where("vector is not null").where(finite)
    distinct = usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    scaled = distinct.withColumn("length", length).where("length > 0 and length < double('infinity')")
    return scaled.select("id", "copies", "vector", F.transform("vector", lambda x: x / F.col("length")).alias("unit"))


def _matrix(units: pd.Series) -> np.ndarray:
    return np.stack(units.to_numpy()).astype(np.float64)


def pruned_neighbours(x: np.ndarray, alpha: float = 1.2) -> list[np.ndarray]:
    """For each row its near neighbours, leaving out those much nearer to one already taken."""
    found = []
    for start in range(0, len(x), 500):
        near = x[start : start + 500] @ x.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        k = min(CANDIDATES, len(x) - 1)
        top = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.zeros((len(near), 0), int)
        for row, candidates in zip(near, top):
            candidates = candidates[np.argsort(-row[candidates])]
            taken = []
            while len(candidates) and len(taken) < DEGREE:
                best = candidates[0]
                taken.append(best)
                apart = np.sqrt(np.maximum(0, 2 - 2 * (x[candidates] @ x[best])))
                candidates = candidates[(alpha * apart > np.sqrt(np.maximum(0, 2 - 2 * row[candidates])))]
                candidates = candidates[candidates != best]
            found.append(np.array(taken, int))
    return found


def search_range(x: np.ndarray, graph: list[np.ndarray], start: int, query: np.ndarray, threshold: float) -> dict[int, float]:
    """Rows met within ``threshold`` of the query, with their cosines.

    Greedy steps towards the query keep the best ``BEAM`` rows; rows in reach of the threshold are
    always followed, however many there are.
    """
    seen = {start}
    first = float(x[start] @ query)
    queue, best, found = [(-first, start)], [first], {}
    while queue:
        near, at = heapq.heappop(queue)
        if -near < threshold - SLACK and len(best) >= BEAM and -near < best[0]:
            break
        if -near >= threshold:
            found[at] = -near
        fresh = [k for k in graph[at].tolist() if k not in seen]
        if fresh:
            seen.update(fresh)
            for k, cosine in zip(fresh, (x[fresh] @ query).tolist()):
                heapq.heappush(queue, (-cosine, k))
                if len(best) < BEAM:
                    heapq.heappush(best, cosine)
                else:
                    heapq.heappushpop(best, cosine)
    return found


def _shards(units: DataFrame, overlap: int) -> DataFrame:
    """Deal every vector to the shards of its nearest centres; ``home`` marks the nearest one."""
    count = min(MAX_CENTRES, units.count() // SHARD_ROWS + 1)
    sample = units.orderBy(F.xxhash64("id"), "id").limit(count).select("unit").toPandas()
    shared = units.sparkSession.sparkContext.broadcast(_matrix(sample["unit"]) if len(sample) else None)

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centres = shared.value
        for batch in batches:
            if not len(batch):
                continue
            near = _matrix(batch["unit"]) @ centres.T
            order = np.argsort(-near, axis=1)[:, :overlap]
            rows = np.repeat(np.arange(len(batch)), order.shape[1])
            yield batch.iloc[rows].assign(shard=order.ravel(), home=np.tile(np.arange(order.shape[1]) == 0, len(batch)))

    return units.select("id", "unit").mapInPandas(dealt, "id long, unit array<double>, shard int, home boolean")


def linked_pairs(units: DataFrame, threshold: float, overlap: int) -> DataFrame:
    """(a, b), a < b: pairs of distinct vectors found within the threshold."""
    dealt = saved(_shards(units, overlap), "embedding-shards")

    def linked(shard: pd.DataFrame) -> pd.DataFrame:
        ids = shard["id"].to_numpy()
        graph = pruned_neighbours(_matrix(shard["unit"]))
        return pd.DataFrame({"id": ids, "near": [ids[g] for g in graph]})

    lists = dealt.groupBy("shard").applyInPandas(linked, "id long, near array<long>")
    united = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))

    def searched(shard: pd.DataFrame) -> pd.DataFrame:
        ids, x = shard["id"].to_numpy(), _matrix(shard["unit"])
        place = {k: n for n, k in enumerate(ids.tolist())}
        graph: list[set] = [{place[k] for k in near if k in place} for near in shard["near"]]
        for at, near in enumerate([*map(tuple, graph)]):  # walkable both ways
            for k in near:
                graph[k].add(at)
        lists = [np.array(sorted(g), int) for g in graph]
        medoid = int(np.argmax(x @ x.mean(0)))
        a, b = [], []
        for at in range(len(ids)):
            # Searched with some slack, as a cosine's last digits depend on how it was added up.
            for k in search_range(x, lists, medoid, x[at], threshold - 1e-9):
                if k != at and x[min(at, k)] @ x[max(at, k)] >= threshold:
                    a.append(min(ids[at], ids[k]))
                    b.append(max(ids[at], ids[k]))
        return pd.DataFrame({"a": pd.Series(a, dtype="int64"), "b": pd.Series(b, dtype="int64")}).drop_duplicates()

    return dealt.join(united, "id").groupBy("shard").applyInPandas(searched, "a long, b long").distinct()


def measured_recall(units: DataFrame, pairs: DataFrame, threshold: float) -> float:
    """Share of true pairs found for up to ``AUDITED`` vectors, each compared with all others."""
    sample = units.orderBy(F.xxhash64("id", F.lit("audit")), "id").limit(AUDITED).select("id", "unit").toPandas()
    if not len(sample):
        return 1.0
    ids, x = sample["id"].to_numpy(), _matrix(sample["unit"])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows, columns = np.nonzero(_matrix(batch["unit"]) @ x.T >= threshold)
                yield pd.DataFrame({"a": batch["id"].to_numpy()[rows], "b": ids[columns]}).query("a != b")

    true = units.select("id", "unit").mapInPandas(compared, "a long, b long")
    true = true.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    seen = pairs.withColumn("found", F.lit(1))
    row = true.join(seen, ["a", "b"], "left").agg(F.count("*").alias("all"), F.count("found").alias("found")).first()
    return row["found"] / row["all"] if row["all"] else 1.0


def near_duplicate_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    overlap: int = 3,
    least_recall: float = 0.97,
) -> DataFrame:
    """(id, n_links, component_id, kept) per vector.

    ``n_links`` counts the other vectors at a cosine of ``threshold`` or more, ``component_id`` is
    the smallest id that links reach, and one vector per component is kept.  Equal vectors are
    searched once.  Unusable vectors (see ``unit_vectors``) link with nothing and are kept.
    """
    units = saved(unit_vectors(vectors, id_column, vector_column), "unit-vectors")
    while True:
        pairs = saved(linked_pairs(units, threshold, overlap), "embedding-links")
        recall = measured_recall(units, pairs, threshold)
        if recall >= least_recall:
            break
        if overlap > 24:
            raise RuntimeError(f"found only {recall:.0%} of the audited links with {overlap} shards per vector")
        overlap *= 2
    copies = units.select(F.col("id").alias("b"), "copies")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both.join(copies, "b").groupBy(F.col("a").alias("id")).agg(F.sum("copies").alias("others"))
    groups = connected_components(pairs)
    found = units.join(near, "id", "left").join(groups, "id", "left").select(
        "vector",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    key, vector = F.col(f"`{id_column}`").alias(id_column), F.col(f"`{vector_column}`").cast("array<double>").alias("vector")
    component = F.coalesce("component_id", F.col(id_column)).cast("long")
    return vectors.select(key, vector).join(found, "vector", "left").select(
        id_column,
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col(id_column) == component).alias("kept"),
    )
