from caseloom.functions.identifiers import IdFormat
from caseloom.operators.duplicates import (
    collapse_duplicates,
    suffix_duplicate_ids,
    with_duplicate_of,
    with_key_count,
)
from caseloom.operators.ids import append_with_ids, fill_missing_ids, get_id_usage
from tests.support import assert_rows_equal, rows, get_shuffle_columns

ID_FORMAT = IdFormat("P", 3)


def run_extend_ids(table, *keys_and_ids):
    df = table(
        "row int, key string, id string",
        *((row_no, *values) for row_no, values in enumerate(keys_and_ids)),
    )
    return [
        new_id
        for _, new_id in rows(
            fill_missing_ids(df, "id", "key", "row", ID_FORMAT), "row", "id"
        )
    ]


def test_assigns_id_per_row_when_all_ids_are_null(table):
    assert run_extend_ids(table, ("a", None), ("a", None), (None, None)) == [
        "P001",
        "P002",
        "P003",
    ]


def test_assigns_new_ids_in_first_seen_order_without_reusing_existing_ids(table):
    ids = run_extend_ids(
        table, ("z", None), ("a", "P007"), ("a", None), ("z", None), (None, None)
    )
    assert ids == ["P008", "P007", "P009", "P008", None]


def test_max_id_uses_numeric_ordering(table):
    assert run_extend_ids(table, ("a", "P999"), ("b", "P1000"), ("c", None)) == [
        "P999",
        "P1000",
        "P1001",
    ]


def test_malformed_ids_are_preserved_and_do_not_advance_sequence(table):
    assert run_extend_ids(table, ("a", "p55"), ("b", None), ("b", None)) == [
        "p55",
        "P001",
        "P001",
    ]


def test_id_usage(table):
    assert get_id_usage(
        table("id string", [" P12"], ["x"], [None]), "id", ID_FORMAT
    ) == (3, 2, 12)
    assert get_id_usage(table("id string"), "id", ID_FORMAT) == (0, 0, 0)


def test_each_appended_table_gets_next_id_range_even_for_existing_keys(table):
    base_df = table("row int, key string, id string", [5, "a", "P003"], [9, "b", None])
    new_dfs = [
        table("row int, key string", [2, "a"], [1, "c"], [3, "c"]),
        table("row int, key string", [0, "c"]),
    ]
    assert_rows_equal(
        append_with_ids(base_df, new_dfs, "id", "key", "row", ID_FORMAT).select(
            "key", "id"
        ),
        [
            ("a", "P003"),
            ("b", "P004"),
            ("c", "P005"),
            ("c", "P005"),
            ("a", "P006"),
            ("c", "P007"),
        ],
    )


def test_appended_ids_continue_after_per_row_base_ids(table):
    base_df = table(
        "row int, tie int, key string, id string", [1, 8, "a", None], [1, 2, "a", None]
    )
    appended_df = append_with_ids(
        base_df,
        [table("row int, key string", [0, "a"])],
        "id",
        "key",
        "row",
        ID_FORMAT,
        ["tie"],
    )
    assert_rows_equal(
        appended_df.select("tie", "id"), [(2, "P001"), (8, "P002"), (None, "P003")]
    )


def test_duplicate_ids_get_numbered_suffixes(table):
    df = table("row int, id string", *enumerate(["X", "Y", "X", None, "X", None]))
    assert_rows_equal(
        suffix_duplicate_ids(df, "id", ["row"], "_Dx", "new_id").drop("id"),
        [
            (0, 1, "X"),
            (1, 1, "Y"),
            (2, 2, "X_Dx2"),
            (3, None, None),
            (4, 3, "X_Dx3"),
            (5, None, None),
        ],
    )


def test_null_keys_form_one_group(table):
    assert_rows_equal(
        with_key_count(table("k int", [1], [None], [None]), ["k"], "n"),
        [(1, 1), (None, 2), (None, 2)],
    )


def test_duplicates_reference_first_occurrence(table):
    df = table("row int, v string", [3, None], [1, None], [2, "a"])
    assert_rows_equal(
        with_duplicate_of(df, ["v"], "row", "copy_of"),
        [(1, None, None), (2, "a", None), (3, None, 1)],
    )


def test_collapse_duplicates_applies_label_even_to_identical_values(table):
    events_df = table(
        "patient string, event string", ["a", "Death"], ["a", "Death"], ["b", "Death"]
    )
    assert_rows_equal(
        collapse_duplicates(events_df, "patient", "event", "Several"),
        [("a", "Several"), ("b", "Death")],
    )


def test_id_assignment_and_deduplication_share_single_shuffle(table, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_df = table("row int, key string, id string", (0, "a", "own"))
    new_df = table("row int, key string, payload string", (1, "a", "x"), (2, "a", "x"))
    merged_df = append_with_ids(
        base_df,
        [new_df],
        "id",
        "key",
        "row",
        ID_FORMAT,
        combine=lambda df: df.drop("row").distinct(),
    )
    shuffles = get_shuffle_columns(merged_df.filter("id != 'own'"))
    assert sum("payload" in columns for columns in shuffles) == 1
    assert merged_df.count() == 2


def test_combine_preserves_results_and_avoids_partition_skew_on_hot_key(
    spark, table, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    base_df = table(
        "row long, key string, id string",
        (0, "0", "own"),
        (1, "0", None),
        (2, "1", None),
        (3, None, None),
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id AS row", "string(IF(id < 999, id, 0)) AS key", "id % 5000 AS payload"
    )
    args = (base_df, [skewed_df], "id", "key", "row", ID_FORMAT)
    merged_df = append_with_ids(*args, combine=lambda df: df.drop("row").distinct())
    assert rows(merged_df) == rows(append_with_ids(*args).drop("row").distinct())
    partition_sizes = [
        row["count"]
        for row in merged_df.selectExpr("spark_partition_id() AS p")
        .groupBy("p")
        .count()
        .collect()
    ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)
