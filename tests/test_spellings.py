"""Tests for spelling clusters against a brute-force pairwise reference. Typos are synthetic."""

from collections import Counter
from itertools import combinations
from os.path import commonprefix
from random import Random

import pytest

from docketry.operators.components import connected_components
from docketry.operators.lookup import estimated_bytes
from docketry.quality import queries
from docketry.quality.spellings import cluster_offence_spellings
from docketry.schemas import RAW_CASES
from tests.comparison import connect_duckdb
from tests.rows import frame, collect_sorted_rows


def is_within_one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def cluster_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    clusters = {spelling: {spelling} for spelling in counts}
    for a, b in combinations(counts, 2):
        if b not in clusters[a] and is_within_one_edit(a.lower(), b.lower()):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            spelling,
            counts[spelling],
            min(members, key=lambda s: (-counts[s], s)),
            len(members),
        )
        for spelling, members in clusters.items()
    )


def assert_clusters(result_df, offences):
    counts = Counter(
        filter(None, (offence and offence.strip(" ") for offence in offences))
    )
    assert collect_sorted_rows(result_df) == cluster_by_brute_force(counts)


def run_offence_clustering(spark, offences):
    return cluster_offence_spellings(
        frame(spark, RAW_CASES, [{"offence_type": o} for o in offences])
    )


def test_clusters_short_and_edge_case_spellings(spark):
    rng = Random(0)
    offences = ["".join(rng.choices("abÉé\U0001f600 ", k=6)) for _ in range(300)]
    offences += ["x", "y", "xy", "Theft", "Thfet", " THEFT", "\tTheft", "", "  ", None]
    assert_clusters(run_offence_clustering(spark, offences), offences)


def test_clusters_long_strings_with_typos_at_any_position(spark):
    rng = Random(1)
    offences = []
    for length in (47, 48, 49, 96, 97, 624, 625, 5000):
        for position in {0, 46, 47, 48, 49, length - 1, length}:
            for inserted, num_deleted in (("#", 0), ("#", 1), ("", 1), ("##", 1)):
                text = "".join(rng.choices("abcdefgh", k=length))
                offences += [
                    text,
                    text[:position] + inserted + text[position + num_deleted :],
                ]
    assert_clusters(run_offence_clustering(spark, offences), offences)


def test_clusters_match_brute_force_on_sample_tables(spark, medium_tables):
    offences = (
        connect_duckdb(medium_tables)
        .sql("SELECT offence_type FROM raw_cases")
        .fetchall()
    )
    result_df = queries.offence_spelling_clusters(spark, medium_tables)
    assert_clusters(result_df, [offence for (offence,) in offences])


@pytest.mark.parametrize("tables", ["small", "odd"], indirect=True)
def test_misspelled_members_map_to_most_frequent_cluster_member(spark, tables):
    sql = """SELECT offence_type, offence_key, count(case_id)
             FROM dim_offence LEFT JOIN fact_cases USING (offence_key) GROUP BY ALL"""
    members = connect_duckdb(tables).sql(sql).fetchall()
    keys = {label: key for label, key, _ in members}
    clusters = cluster_by_brute_force({label: count for label, _, count in members})
    expected = [
        (keys[s], s, count, keys[canonical], canonical)
        for s, count, canonical, _ in clusters
        if s != canonical
    ]
    assert expected
    assert collect_sorted_rows(queries.offence_member_merges(spark, tables)) == sorted(
        expected
    )


def test_path_and_star_graphs_each_form_one_component(spark):
    path_edges = [(node, node + 1) for node in range(1000)]
    star_edges = [(-1, -node) for node in range(2, 501)]
    components_df = connected_components(
        frame(spark, "node long, other long", path_edges + star_edges)
    )
    assert collect_sorted_rows(components_df.groupBy("component").count(), "count") == [
        (500,),
        (1001,),
    ]
    assert estimated_bytes(components_df) < 10**100, "size estimates must not compound"
