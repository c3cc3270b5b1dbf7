"""Test that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from termtide.plans import all_queries
from tests.support import data_dir


@pytest.fixture
def plan_of(spark, no_broadcast, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(name, executed=False):
        result_df = all_queries()[name](spark, data_dir("sf0.001"))
        if executed:
            result_df.collect()
        result_df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "most_important_term",
        "score_merged_inputs",
        "repair_stale_counts",
        "attach_published_count",
        "resend_term_changes",
        "validate_manifest",
        "search_phrases",
    ],
)
def test_plan_avoids_python_udfs_single_partitions_broadcasts_and_cross_joins(
    plan_of, name
):
    assert not re.findall(
        "Python|Arrow|SinglePartition|Broadcast|Cartesian", plan_of(name)
    )


@pytest.mark.parametrize("name", ["running_document_frequency"])
def test_terms_are_aggregated_per_block_before_shuffle(plan_of, name):
    lines = plan_of(name).splitlines()
    shuffle_inputs = [
        lines[i + 1]
        for i, line in enumerate(lines)
        if "Exchange hashpartitioning(term" in line
    ]
    assert len(shuffle_inputs) == 1
    assert re.search(r"HashAggregate\(keys=\[term#\d+, _block", shuffle_inputs[0])


@pytest.mark.parametrize("name", ["running_document_frequency", "most_important_term"])
def test_both_text_passes_reuse_one_scan_and_exchange(plan_of, name):
    final_plan = plan_of(name, executed=True).partition("Initial Plan")[0]
    assert len(re.findall("ReadSchema: .*text:", final_plan)) == 1
    assert re.search("ReusedExchange .*text.*_block", final_plan)


@pytest.mark.parametrize(
    "name", ["top_documents_per_term", "daily_top_terms", "search_bm25"]
)
def test_rankings_apply_partial_window_group_limit_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("running_document_count", "text"),
        ("folder_inventory", "content"),
        ("reconcile_loads", "payload"),
    ],
)
def test_unused_large_columns_are_pruned(plan_of, name, unread):
    assert not re.search(f"ReadSchema: .*{unread}:", plan_of(name))


def test_topic_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(topic,texts\)", plan_of("reconcile_loads")
    )
