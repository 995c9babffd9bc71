"""Approximate nearest neighbour search by inner product, using a distributed kd-tree.

The top levels of the tree partition the projected vectors into cells, and each task builds the
subtree for one cell. A query first searches its own cell to get a minimum score, then probes
only the cells that the chi-square test cannot prune.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from loadaudit.llm.projection_search import (
    KdTree,
    Projection,
    Vectors,
    search_block,
    squared_box_distances,
)
from loadaudit.llm.tasks import make_batch_udf, make_row_udf
from loadaudit.operators.groups import first_per_key, top_per_key
from loadaudit.operators.joins import lookup
from loadaudit.session import shuffle_partitions
from loadaudit.sources.scratch import staged

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEYS = ("cell", "vector_band", "query_band")
_SAMPLE_ROWS_PER_CELL = 16


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the top ``count`` vectors by inner product for each query.

    Vectors are projected to ``dimensions`` dimensions, and a true neighbour is found with probability
    at least ``confidence``. Cell boundaries come from a sample of about ``sample_rows`` rows (at most
    twice that), which also bounds the number of cells; every vector is indexed. A task holds about
    ``cell_rows`` vectors and ``query_rows`` queries, and larger cells are hash-partitioned into bands.
    """

    count: int = 20
    dimensions: int = 12
    confidence: float = 0.95
    cell_rows: int = 8_192
    query_rows: int = 4_096
    sample_rows: int = 200_000
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.count,
            self.dimensions,
            self.cell_rows,
            self.query_rows,
            self.sample_rows,
        )
        if min(sizes) < 1 or not 0 < self.confidence < 1:
            raise ValueError("Sizes must be positive, and confidence between 0 and 1")

    def search(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.

        Both inputs need ``vec_id`` and ``embedding`` columns. A query never matches its own id, and
        ties go to the smaller id. Rows with a null id are ignored, as are vectors that are null, empty,
        zero or contain a null or non-finite value. Duplicate ids keep the first vector in array sort
        order. Vectors are zero-padded to the largest dimension.
        """
        # Among identical vectors, only the smallest count + 1 ids can appear in any query's results.
        index_df = staged(
            top_per_key(
                _clean_vectors(vectors), ["embedding"], ["vec_id"], self.count + 1
            )
        )
        query_df = staged(_clean_vectors(queries))
        max_width = F.max(size("embedding"))
        row_count, width, max_norm = index_df.agg(
            F.count("*"), max_width, F.max("length")
        ).first()
        width = max(width or 1, query_df.agg(max_width).first()[0] or 1)
        projection = Projection.random(
            width, max_norm or 1.0, self.dimensions, self.confidence, self.seed
        )
        index_df = _zero_pad_embeddings(index_df, width)
        query_df = _zero_pad_embeddings(query_df, width)

        def project(embeddings: pa.Array) -> list[np.ndarray]:
            return list(projection.of_vectors(_to_matrix(embeddings, width)))

        projected = index_df.withColumn(
            "point", make_batch_udf(project, "array<double>")("embedding")
        )
        top_tree = self._top_of_tree(projected, row_count)

        def assign_point_cells(points: pa.Array) -> np.ndarray:
            return top_tree.leaf_of(_to_matrix(points, self.dimensions))

        def assign_query_cells(embeddings: pa.Array) -> np.ndarray:
            return top_tree.leaf_of(
                projection.of_queries(_to_matrix(embeddings, width))
            )

        cells = staged(
            projected.withColumn(
                "cell", make_batch_udf(assign_point_cells, "long")("point")
            )
        )
        initial_probes = staged(
            query_df.withColumn(
                "cell", make_batch_udf(assign_query_cells, "long")("embedding")
            )
        )
        candidates = self._search_cells(
            cells, initial_probes.withColumn("floor", lit(-np.inf)), projection
        )
        if top_tree.depth:
            candidates = staged(candidates)
            extra_probes = staged(
                self._further_visits(initial_probes, candidates, cells, projection)
            )
            candidates = candidates.unionByName(
                self._search_cells(cells, extra_probes, projection)
            )
        return self._ranked(candidates).select("query_id", "rank", "vec_id", "score")

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        return top_per_key(
            candidates, ["query_id"], [desc("score"), "vec_id"], self.count, "rank"
        )

    def _top_of_tree(self, projected: DataFrame, row_count: int) -> KdTree:
        max_cells = max(self.sample_rows // _SAMPLE_ROWS_PER_CELL, 1)
        depth = min(
            KdTree.depth_for(max(row_count, 1), self.cell_rows),
            max_cells.bit_length() - 1,
        )
        if not depth:
            return KdTree(np.empty((0, self.dimensions)), 0)
        is_sampled = (
            pmod(xxhash64(lit(self.seed), "vec_id"), lit(row_count)) < self.sample_rows
        )
        sample = (
            projected.filter(is_sampled)
            .select("vec_id", "point")
            .limit(2 * self.sample_rows)
            .toArrow()
        )
        return KdTree(
            _to_matrix(
                sample.sort_by("vec_id")["point"].combine_chunks(), self.dimensions
            ),
            depth,
        )

    def _further_visits(
        self,
        initial_probes: DataFrame,
        candidates: DataFrame,
        cells: DataFrame,
        projection: Projection,
    ) -> DataFrame:
        """Return each query with its minimum score, once per additional cell within its search radius."""

        def build_corner(agg_func) -> Column:
            return array(
                *(agg_func(col("point")[axis]) for axis in range(self.dimensions))
            )

        # Safe to collect: there is one bounding box per cell, and the sample size bounds the cell count.
        boxes = (
            cells.groupBy("cell")
            .agg(build_corner(F.min), build_corner(F.max))
            .collect()
        )
        cell_ids, box_mins, box_maxs = map(np.array, zip(*boxes))

        def find_probe_cells(
            embedding: np.ndarray, min_score: float, own_cell: int
        ) -> np.ndarray:
            (sq_dists,) = squared_box_distances(
                projection.of_queries(embedding[None]), box_mins, box_maxs
            )
            return cell_ids[
                (sq_dists <= projection.reach(min_score, np.linalg.norm(embedding)))
                & (cell_ids != own_cell)
            ]

        kth_scores = (
            self._ranked(candidates)
            .filter(col("rank") == self.count)
            .select("query_id", "score")
        )
        with_min_score = lookup(
            initial_probes, kth_scores.toDF("vec_id", "floor"), "vec_id", "left"
        )
        with_min_score = with_min_score.withColumn(
            "floor", coalesce("floor", lit(-np.inf))
        )
        probe_cells = make_row_udf(find_probe_cells, "array<long>")(
            "embedding", "floor", "cell"
        )
        return with_min_score.withColumn("cell", explode(probe_cells))

    def _search_cells(
        self, cells: DataFrame, probes: DataFrame, projection: Projection
    ) -> DataFrame:
        """Search each cell by cogrouping every band of its vectors with every band of its queries."""

        def count_bands(df: DataFrame, band_col: str, band_size: int) -> DataFrame:
            return df.groupBy("cell").agg(
                ceil(F.count("*") / band_size).alias(f"{band_col}s")
            )

        vector_bands = count_bands(cells, "vector_band", self.cell_rows)
        band_counts = staged(
            lookup(
                vector_bands, count_bands(probes, "query_band", self.query_rows), "cell"
            )
        )

        def group_by_tile(df: DataFrame, band_col: str, other_band_col: str):
            other_bands = sequence(lit(0).cast("long"), col(f"{other_band_col}s") - 1)
            return (
                lookup(df, band_counts, "cell")
                .withColumn(band_col, pmod(xxhash64("vec_id"), col(f"{band_col}s")))
                .select(
                    *df.columns, band_col, explode(other_bands).alias(other_band_col)
                )
                .repartition(shuffle_partitions(df.sparkSession), *_TILE_KEYS)
                .groupBy(*_TILE_KEYS)
            )

        def search_tile(block: pa.Table, queries: pa.Table) -> pa.Table:
            results = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            if len(block) and len(queries):
                inputs = (
                    _to_vectors(table, projection.width)
                    for table in (block.sort_by("vec_id"), queries)
                )
                results = search_block(
                    *inputs, queries["floor"].to_numpy(), self.count, projection
                )
            return pa.table(list(results), names=["query_id", "vec_id", "score"])

        blocks = group_by_tile(cells.drop("point"), "vector_band", "query_band")
        return blocks.cogroup(
            group_by_tile(probes, "query_band", "vector_band")
        ).applyInArrow(search_tile, _RESULT_SCHEMA)


def _clean_vectors(df: DataFrame) -> DataFrame:
    """Return one finite, non-zero, double-precision vector per id, with its L2 norm as ``length``."""
    typed = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    norm = sqrt(aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x))
    # Spark sorts NaN above infinity, and a null component makes the norm null.
    is_valid = isnotnull("vec_id") & (col("length") > 0) & (col("length") < np.inf)
    return first_per_key(
        typed.withColumn("length", norm).filter(is_valid), ["vec_id"], ["embedding"]
    )


def _zero_pad_embeddings(df: DataFrame, width: int) -> DataFrame:
    zeros = array_repeat(lit(0.0), width - size("embedding"))
    return df.select("vec_id", concat("embedding", zeros).alias("embedding"))


def _to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(-1, width)


def _to_vectors(table: pa.Table, width: int) -> Vectors:
    return Vectors(
        table["vec_id"].to_numpy(),
        _to_matrix(table["embedding"].combine_chunks(), width),
    )
