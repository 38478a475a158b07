import random
from collections import Counter, defaultdict

import pytest

from nightledger.operators import graphs
from nightledger.schemas import STRING, Table
from nightledger.sources.scratch import materialize
from tests.building import create_dataframe
from tests.comparing import collect_row_counts

MEMBERSHIPS = Table("memberships", {"member": STRING, "group": STRING})
MEMBERS = Table("members", {"member": STRING})


def build_chain_edges(prefix, length):
    return [
        (f"{prefix}{link + offset:04}", f"{prefix}-{link}")
        for link in range(length - 1)
        for offset in (0, 1)
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    memberships = (
        build_chain_edges("c", 600)
        + [(f"s{index}", "star") for index in range(600)] * 2
        + [("alone", "own")]
    )
    memberships += [
        (f"r{rng.randrange(300)}", f"g{rng.randrange(300)}") for _ in range(300)
    ]
    members_by_group = defaultdict(set)
    for member, group in memberships:
        members_by_group[group].add(member)
    expected = []
    for members in members_by_group.values():
        overlapping = [component for component in expected if component & members]
        expected = [component for component in expected if not component & members] + [
            members.union(*overlapping)
        ]

    members_by_label = defaultdict(list)
    for member, label in graphs.find_connected_components(
        create_dataframe(spark, MEMBERSHIPS, memberships)
    ).collect():
        members_by_label[label].append(member)
    assert sorted(map(sorted, members_by_label.values())) == sorted(
        sorted(component) for component in expected if len(component) > 1
    )


def test_nearest_source_breaks_ties_by_smallest_id(spark):
    memberships_df = create_dataframe(
        spark, MEMBERSHIPS, build_chain_edges("c", 7) + build_chain_edges("apart", 2)
    )
    result_df = graphs.find_nearest_sources(
        memberships_df,
        create_dataframe(spark, MEMBERS, [("c0004",), ("c0000",), ("unlinked",)]),
    )
    nearest_sources = {
        0: (0, 0),
        1: (0, 1),
        2: (0, 2),
        3: (4, 1),
        4: (4, 0),
        5: (4, 1),
        6: (4, 2),
    }
    expected = [
        (f"c{member:04}", f"c{source:04}", distance)
        for member, (source, distance) in nearest_sources.items()
    ]
    assert collect_row_counts(result_df) == Counter(
        [*expected, ("unlinked", "unlinked", 0)]
    )


def test_pagerank_conserves_total_weight(spark):
    memberships_df = create_dataframe(
        spark, MEMBERSHIPS, [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", "z")]
    )
    ranks_df = graphs.compute_personalised_pagerank(
        memberships_df,
        create_dataframe(spark, MEMBERS, [("a",)]),
        iterations=2,
        damping=0.8,
    )
    assert {row.group: row.weight for row in ranks_df.collect()} == pytest.approx(
        {"x": 0.8, "y": 0.2, "z": 0}
    )


def test_bfs_input_shrinks_at_each_level(spark, monkeypatch):
    state_dfs = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: state_dfs.append(materialize(df)) or state_dfs[-1],
    )
    memberships = build_chain_edges("c", 5) + [
        (f"alone{index}", f"own{index}") for index in range(50)
    ]
    graphs.find_nearest_sources(
        create_dataframe(spark, MEMBERSHIPS, memberships),
        create_dataframe(spark, MEMBERS, [("c0000",)]),
    )
    assert [state_df.dropna(subset="group").count() for state_df in state_dfs] == [
        8,
        6,
        4,
        2,
        0,
    ]
