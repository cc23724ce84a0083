"""Test the generic operators against plain Python reference results on small DataFrames."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from firmlake.operators import columns, relate, rows
from firmlake.operators.distinct import count_with_subtotals
from firmlake.operators.itemsets import deduplicate_baskets, find_frequent_itemsets
from firmlake.operators.neighbours import nearest_by_cosine
from firmlake.operators.pairs import fan_out_join
from firmlake.operators.ranking import (
    histogram_median,
    top_per_group,
    with_position,
    with_running_total,
)
from firmlake.operators.sampling import sample_each_stratum
from firmlake.plans.recipes import PUBLISHED_LETTER_MAP
from firmlake.session import temporary_settings
from tests.support import assert_same_rows, make_df, sort_rows, collect_sorted_rows


@pytest.fixture
def several_partitions(spark):
    """Disable AQE partition coalescing so that small DataFrames span multiple partitions, like large ones."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_assign_column_names_is_positional_and_validates_column_count(spark):
    df = make_df(spark, "b string, a string", [("1", "x")])
    assert columns.assign_column_names(df, ["a", "b"]).first().asDict() == {
        "a": "1",
        "b": "x",
    }
    with pytest.raises(ValueError, match="expected 3 columns"):
        columns.assign_column_names(df, ["a", "b", "c"])


def test_unknown_column_raises(spark):
    df = make_df(spark, "code string", [])
    assert columns.rename_columns(df, {"code": "key"}).columns == ["key"]
    with pytest.raises(ValueError, match="no such columns: cod"):
        columns.rename_columns(df, {"cod": "key"})
    with pytest.raises(ValueError, match="no such columns: cod"):
        columns.convert_columns(df, {"cod": F.lit(1)})


def test_published_letter_map_differs_from_accent_folding(spark):
    names_df = make_df(
        spark, "name string", [("criação açúcar câmbio pêlo avô Óleo põe û",)]
    )
    mapped_df = columns.map_characters(names_df, "name", *PUBLISHED_LETTER_MAP)
    assert mapped_df.first().name == "criacao acecar cimbio polo avu Óleo põe "
    assert (
        columns.fold_accents(names_df, "name").first().name
        == "criacao acucar cambio pelo avo Oleo poe u"
    )


def test_drop_missing_values_drops_null_and_nan_but_keeps_empty_strings(spark):
    df = make_df(
        spark,
        "name string, x double",
        [("", 1.0), (None, 1.0), ("a", math.nan), ("a", None)],
    )
    assert collect_sorted_rows(rows.drop_missing_values(df, ["name", "x"])) == [
        ("", 1.0)
    ]


def test_filter_by_min_year_checks_every_date_column(spark):
    min_date = date(1900, 1, 1)
    too_early = date(1899, 12, 31)
    df = make_df(
        spark,
        "a date, b date",
        [
            (min_date, min_date),
            (too_early, min_date),
            (min_date, too_early),
            (None, min_date),
        ],
    )
    assert collect_sorted_rows(rows.filter_by_min_year(df, ["a", "b"], 1900)) == [
        (min_date, min_date)
    ]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_deduplication_is_independent_of_row_order_and_partitioning(spark, partitions):
    records = [
        ("k", "b", 1),
        ("k", "a", 2),
        ("k", "a", 2),
        ("n", None, 3),
        ("n", "a", 1),
    ]
    records += [(None, "É", 1), (None, "z", 2)]
    random.Random(partitions).shuffle(records)
    df = make_df(spark, "key string, name string, rank int", records).repartition(
        partitions
    )
    deduplicated_df = rows.deduplicate_by_key(df, ["key"], count_as="n")
    assert collect_sorted_rows(deduplicated_df) == [
        (None, "z", 2, 2),
        ("k", "a", 2, 3),
        ("n", None, 3, 2),
    ]
    assert collect_sorted_rows(
        rows.deduplicate_by_key(deduplicated_df, ["key"])
    ) == collect_sorted_rows(deduplicated_df)
    assert collect_sorted_rows(rows.deduplicate_by_key(df, ["key"], ["rank"])) == [
        (None, "É", 1),
        ("k", "b", 1),
        ("n", "a", 1),
    ]


def test_deduplication_rejects_map_columns(spark):
    with pytest.raises(TypeError, match="tags"):
        rows.deduplicate_by_key(
            spark.range(1).withColumn("tags", F.create_map("id", "id")), ["id"]
        )


def test_attach_names_joins_on_exact_string_codes(spark):
    facts_df = make_df(spark, "code string", [("01",), ("1",), ("02",), (None,)])
    lookup_df = make_df(
        spark, "c string, n string", [("01", "one"), ("02", None), (None, "no code")]
    )
    assert collect_sorted_rows(
        relate.attach_names(facts_df, lookup_df, "code", "name")
    ) == [("01", "one"), ("02", None)]
    assert collect_sorted_rows(
        relate.attach_names(facts_df, lookup_df, "code", "name", how="left")
    ) == sort_rows([("01", "one"), ("02", None), ("1", None), (None, None)])
    with pytest.raises(TypeError, match="int in the code list"):
        relate.attach_names(
            facts_df, make_df(spark, "c int, n string", []), "code", "name"
        )


def test_counts_sort_descending_with_tiebreaker(spark):
    counts_df = relate.count_by(
        make_df(spark, "uf string", [(uf,) for uf in "cabbc"]), ["uf"], "n"
    )
    assert [
        row.uf for row in relate.sort_descending(counts_df, "n", ["uf"]).collect()
    ] == ["b", "c", "a"]


def test_mode_per_group_breaks_ties_alphabetically(spark):
    df = make_df(
        spark,
        "town int, uf string",
        [(1, "b"), (1, "b"), (1, "b"), (1, "a"), (2, "z"), (2, "y")],
    )
    assert collect_sorted_rows(
        relate.mode_per_group(df, ["town"], "uf", "usual", "share")
    ) == [(1, "b", 0.75), (2, "y", 0.5)]


def test_top_per_group(spark):
    df = make_df(spark, "g string, x int", [("a", 1), ("a", 3), ("a", 2), (None, 5)])
    assert collect_sorted_rows(top_per_group(df, ["g"], [F.desc("x")], 2, "rank")) == [
        (None, 5, 1),
        ("a", 2, 2),
        ("a", 3, 1),
    ]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_are_consecutive_across_partitions(spark, several_partitions, size):
    numbered_df = with_position(spark.range(size), [F.desc("id")], "position")
    assert collect_sorted_rows(numbered_df) == [
        (row_id, size - row_id) for row_id in range(size)
    ]


def test_histogram_median_handles_groups_spanning_partitions(spark, several_partitions):
    rng = random.Random(2)
    groups = {
        group: [rng.randrange(90) for _ in range(size)]
        for group, size in {"a": 400, "b": 1, None: 37}.items()
    }
    df = make_df(
        spark,
        "g string, x int",
        [(group, x) for group, values in groups.items() for x in values],
    )
    histogram_df = with_running_total(
        relate.count_by(df, ["g", "x"], "n"), ["g"], "x", "n"
    )
    medians = dict(histogram_df.groupBy("g").agg(histogram_median("x", "n")).collect())
    assert medians == {
        group: statistics.median(values) for group, values in groups.items()
    }


def test_cube_subtotals_count_distinct_members(spark):
    rng = random.Random(3)
    records = [
        (rng.choice(["a", "b", None]), rng.choice("xy"), rng.randrange(60))
        for _ in range(120)
    ]
    members_by_group = defaultdict(list)
    for (first, second, member), grouping_id in product(records, range(4)):
        members_by_group[
            None if grouping_id & 2 else first,
            None if grouping_id & 1 else second,
            grouping_id,
        ].append(member)
    df = make_df(spark, "first string, second string, member int", records)
    assert_same_rows(
        collect_sorted_rows(
            count_with_subtotals(df, ["first", "second"], "member", cube=True)
        ),
        [
            (*group, len(members), len(set(members)))
            for group, members in members_by_group.items()
        ],
    )


def test_fan_out_join_returns_all_matching_pairs(spark):
    records = [("hot", n) for n in range(25)] + [("hot", 0), ("cold", 1)]
    left_df = make_df(spark, "key string, a int", [*records, ("alone", 1)])
    joined_df = fan_out_join(
        left_df, make_df(spark, "key string, b int", records), "key", chunk_rows=4
    )
    expected_pairs = [
        (left_key, a, b)
        for (left_key, a), (right_key, b) in product(records, records)
        if left_key == right_key
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected_pairs)


def test_frequent_itemsets_match_brute_force_counts(spark):
    rng = random.Random(4)
    baskets = [rng.sample("abcdefghi", rng.randrange(7)) for _ in range(80)] + [
        list("abcdefghijkl")
    ] * 2
    baskets_df, total = deduplicate_baskets(
        make_df(spark, "x array<string>", [(items,) for items in baskets]), F.col("x")
    )
    assert total == len(baskets)
    for size, itemsets_df in find_frequent_itemsets(
        baskets_df, min_baskets=6, max_size=4
    ).items():
        counts = Counter(
            subset for items in baskets for subset in combinations(sorted(items), size)
        )
        assert (
            collect_sorted_rows(itemsets_df)
            == sorted((*subset, n) for subset, n in counts.items() if n >= 6)
            != []
        )


def test_nearest_neighbours_are_exact_across_blocks(spark):
    rng = random.Random(5)
    vectors = {
        str(n): {f: rng.randint(1, 2) for f in rng.sample("abcdef", rng.randint(1, 3))}
        for n in range(30)
    }
    vectors["alone"] = {"z": 1}

    def cosine(a, b):
        dot_product = sum(
            weight * vectors[b].get(feature, 0)
            for feature, weight in vectors[a].items()
        )
        return (
            dot_product
            / math.hypot(*vectors[a].values())
            / math.hypot(*vectors[b].values())
        )

    expected = []
    for item in vectors:
        neighbours = sorted(
            (-round(cosine(item, b), 9), b)
            for b in vectors
            if b != item and cosine(item, b)
        )
        expected += [
            (item, rank, b, cosine(item, b))
            for rank, (_, b) in enumerate(neighbours[:3], 1)
        ]
    entries = [
        (item, *entry) for item, vector in vectors.items() for entry in vector.items()
    ]
    df = make_df(spark, "item string, feature string, weight int", entries)
    assert_same_rows(
        collect_sorted_rows(nearest_by_cosine(df, 3, block_size=12)), expected
    )


def test_stratified_sample_is_exactly_sized_reproducible_and_uniform(spark):
    sizes = {"one": 1, "ten": 10, "eleven": 11, None: 2000}
    records = [(stratum, n) for stratum, size in sizes.items() for n in range(size)]

    def draw_sample(population, seed, **options):
        df = make_df(spark, "stratum string, n int", population)
        return collect_sorted_rows(
            sample_each_stratum(df, ["stratum"], 10, seed, **options)
        )

    sample = draw_sample(records, seed=0)
    assert Counter(row[0] for row in sample) == {
        "one": 1,
        "ten": 1,
        "eleven": 2,
        None: 200,
    }
    assert {
        stratum: sum(row[3] for row in sample if row[0] == stratum) for stratum in sizes
    } == sizes
    assert draw_sample(records[::-1] + records[:500], seed=0, bucket_bits=2) == sample
    assert draw_sample(records, seed=1) != sample
    quartile_counts = Counter(n // 500 for stratum, n, *_ in sample if stratum is None)
    assert all(30 <= quartile_counts[quartile] <= 70 for quartile in range(4))
