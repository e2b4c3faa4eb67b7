from collections import Counter

from pyspark.sql import functions as F

from civicspark.llm.sharding import Shard, even_tree, place_documents, shard_of, with_new_region
from tests.llm.corpus import documents


def test_growing_moves_documents_only_onto_the_new_shard(spark):
    tree = even_tree(24)
    ids = spark.range(24_000)
    rows = ids.select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), with_new_region(tree, 24)).alias("b")).collect()
    assert all(r.b in (r.a, 24) for r in rows)
    sizes = Counter(r.a for r in rows)
    assert set(sizes) == set(range(24)) and 850 < min(sizes.values()) and max(sizes.values()) < 1150
    assert 850 < sum(r.b == 24 for r in rows) < 1080


def test_a_changed_weight_moves_documents_only_through_its_own_subtree(spark):
    tree = even_tree(12, racks_in_region=2, shards_in_rack=3)
    heavier = [Shard(s.region, s.rack, s.shard, 3.0 if s.shard == 0 else 1.0) for s in tree]
    rows = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).collect()
    region = {s.shard: s.region for s in tree}
    assert all(r.a == r.b or region[r.b] == 0 for r in rows)
    assert 3400 < sum(r.b == 0 for r in rows) < 5200


def test_slots_have_no_gaps_and_odd_rows_are_placed(spark):
    docs = documents(spark, [*(f"text {i}" for i in range(300)), None, "", "é"]).union(documents(spark, [(None, "a"), (None, "a"), (5, "text 5")]))
    rows = place_documents(docs, even_tree(5), with_new_region(even_tree(5), 5)).collect()
    assert len(rows) == 306
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = {r.doc_id: r.size for r in rows if r.doc_id is not None}
    assert (sizes[300], sizes[301], sizes[302]) == (8, 8, 10)
    assert place_documents(docs.limit(0), even_tree(5), even_tree(5)).count() == 0
