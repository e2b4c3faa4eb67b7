"""Stable placement of documents on shards through a weighted hash tree of regions, racks and shards.

At each level a document draws a number for every child from a hash of its id and the child's name, and
goes to the child with the best draw, where a child of twice the weight wins twice as often. Draws do not
depend on the other children. So when a weight changes, documents only move into or out of the subtree
whose weight changed; all others keep their place.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicspark.llm.ranks import number_within
from civicspark.llm.text import text_bytes
from civicspark.session import Scratch


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_in_region: int = 3, shards_in_rack: int = 4) -> list[Shard]:
    """Number shards from 0 and fill racks and regions in order."""
    return [Shard(i // (racks_in_region * shards_in_rack), i // shards_in_rack, i) for i in range(shards)]


def with_new_region(tree: Sequence[Shard], shard: int, weight: float = 1.0) -> list[Shard]:
    """Add a shard under a rack and region of its own, so that documents only move onto that shard."""
    return [*tree, Shard(1 + max((s.region for s in tree), default=-1), 1 + max((s.rack for s in tree), default=-1), shard, weight)]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard of a key, by its value and the tree alone. A null key has a place like any other."""
    weights: dict[str, dict[str, float]] = defaultdict(lambda: defaultdict(float))  # of each node's children
    shards = {}
    for s in tree:
        if s.weight > 0:
            region, rack, shard = f"{s.region}", f"{s.region}/{s.rack}", f"{s.region}/{s.rack}/{s.shard}"
            for parent, child in (("", region), (region, rack), (rack, shard)):
                weights[parent][child] += s.weight
            shards[shard] = s.shard
    if not shards:
        raise ValueError("the tree has no shard with a positive weight")
    children = F.create_map(*itertools.chain.from_iterable(
        (F.lit(parent), F.array(*[F.struct(F.lit(c).alias("name"), F.lit(w).alias("weight")) for c, w in sorted(own.items())])) for parent, own in weights.items()))

    def draw(child: Column) -> Column:
        hashed = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)  # 53 bits, exact as a double
        return F.struct((-F.log((hashed.cast("double") + 0.5) / float(1 << 53)) / child["weight"]).alias("draw"), child["name"].alias("name"))

    node = F.lit("")
    for _ in ("region", "rack", "shard"):
        node = F.array_min(F.transform(F.element_at(children, node), draw))["name"]
    return F.element_at(F.create_map(*itertools.chain.from_iterable((F.lit(n), F.lit(s)) for n, s in shards.items())), node)


def place_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard]) -> DataFrame:
    """Place every document on a shard of ``tree``, and show where a ``grown`` tree would put it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``, ``shard``, ``slot`` (numbers without gaps
    from 0 in each shard) and ``grown_shard``. A null text counts as empty. Rows without an id share one shard;
    repeated rows get slots of their own. An empty table gives an empty result.
    """
    body = text_bytes()
    rows = docs.select("doc_id", (F.octet_length(body) + 8).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
                       shard_of(F.col("doc_id"), tree).alias("shard"), shard_of(F.col("doc_id"), grown).alias("grown_shard"))
    stored = Scratch(docs.sparkSession, "shards").keep(rows)
    return number_within(stored, ["shard"], ["doc_id", "text_crc32"], "slot") \
        .select("doc_id", "size", "text_crc32", "shard", "slot", "grown_shard")
