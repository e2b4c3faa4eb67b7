import random

from civicspark.operators.graph import connected_components


def labelled(links):
    """Smallest reachable vertex by repeated search."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        queue = [start]
        while queue:
            v = queue.pop()
            if v not in found:
                found[v] = start
                queue += near[v]
    return found


def test_components_match_search_on_random_links_a_long_path_and_a_hub(spark):
    rng = random.Random(5)
    path = [(i, i + 1) for i in range(1000, 1120)]
    rng.shuffle(path)
    hub = [(5000, 5001 + i) for i in range(300)] + [(4999, 5100)]
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + path + hub
    links = [x for x in links if x[0] != x[1]]
    got = connected_components(spark.createDataFrame(links + links[:10] + [(7, 7)], "a long, b long")).collect()
    assert {r.vertex: r.component for r in got} == labelled(links)
    assert len(got) == len({r.vertex for r in got})


def test_no_links_give_no_vertices(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
