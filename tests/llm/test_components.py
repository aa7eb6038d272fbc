"""Components of random graphs, long chains and stars against a plain search."""

import random

from taxilake.llm.components import connected_components


def test_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(-500, 500), rng.randint(-500, 500)) for _ in range(350)]
    chain = rng.sample(range(1000, 3000), 300)
    links += list(zip(chain, chain[1:])) + [(5000, i) for i in range(5001, 5400)] + [(7, 7)] + links[:20]
    smallest = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if smallest[a] != smallest[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    found = connected_components(spark.createDataFrame(links, "a long, b long").repartition(5)).collect()
    assert sorted(map(tuple, found)) == sorted((n, s) for n, s in smallest.items() if n != s)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
