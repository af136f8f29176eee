"""Connected components, within one task over numpy arrays and across the cluster.

Pairwise operators reduce the links of each tile pair to a spanning forest
(:func:`join_labels`), so a group of n near copies leaves a task as n rows and
not as n squared. :func:`connected_components` then joins the forests by
alternating star contraction, whose state is the edge table alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.staging import staged


def join_labels(label: np.ndarray, u: np.ndarray, v: np.ndarray) -> None:
    """Merge the components of ``u[i]`` and ``v[i]`` in place.

    ``label[x]`` is the smallest member of the component of ``x``; it must be
    the identity or the outcome of earlier calls.
    """
    while True:
        a, b = label[u], label[v]
        apart = a != b
        if not apart.any():
            return
        u, v, a, b = u[apart], v[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := label[label], label):
            label[:] = up


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a long, b long)`` to the smallest node it reaches.

    Returns ``node, root``; roots themselves have no row, nor do nodes without
    a link to another node. Edges may repeat, point either way or join a node
    to itself. Each round replaces a node's links by links to its smallest
    neighbour, first towards larger and then towards smaller nodes, until only
    stars are left: a number of rounds logarithmic in the longest chain.
    """
    a, b = F.col("a"), F.col("b")
    edges = edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges, before = staged(edges.distinct(), "component-edges"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return edges.select(a.alias("node"), b.alias("root"))
        before = state
        both = edges.union(edges.select(b, a))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(b.alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        edges = staged(small.where(a != b).distinct(), "component-edges")
