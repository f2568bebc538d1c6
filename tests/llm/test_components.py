"""Connected components against a plain search over links made up for the test."""

import random

from tradeflow.llm.components import connected_components


def test_components_of_chains_stars_and_scattered_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    links += links[:5] + [(7, 7)]
    least = {node: node for a, b in links if a != b for node in (a, b)}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(least) and {r.node: r.component for r in found} == least
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
