"""Connected components of small graphs."""

from wayline.operators.components import connected_components


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {
        **{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 120)}}
    assert len(found) == 61
