import random

from gridcast.llm.components import connected_components


def test_components_of_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(k, k + 1) for k in range(200)] + [(999, k) for k in range(300, 360)] + [(500, 500), (601, 600), (600, 601)]
    links += [(rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(90)]
    label = {x: x for link in links for x in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != label[b]
            label[a] = label[b] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert len(got) == len(label) and {r["id"]: r["component"] for r in got} == label
