"""Tests for the campaign page pivot and wide export at low and high title cardinality."""

import csv
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from comeback.config import CAMPAIGN, KEY_COLUMNS, SCREEN_VIEW
from comeback.operators import relational
from comeback.plans import features
from comeback.plans.features_sql import CAMPAIGN_PAGE_VIEWS, EXTRA_FEATURES_WIDE_EXPORT
from comeback.sources import wide_csv
from tests.support import (
    assert_matches_sql,
    make_timestamp,
    day,
    event,
    rows,
    run_sql,
    write_tables,
)

NAMED_COLUMNS = [
    "user_id",
    "cohort_date",
    "payorder",
    "general_isgroup",
    "succeed_group",
]

# Synthetic values that exercise CSV quoting, escaping, encoding and header collisions.
EDGE_CASE_TEXTS = [
    "Sale",
    "sale",
    " Sale ",
    "user_id",
    'a "b",\nc',
    "\r",
    "x\r\ny",
    "\\",
    '"',
    "#",
    "\0",
]
EDGE_CASE_TEXTS += ["\u00e9", "e\u0301", "\uff5e", "\U0001f600"]


def view(user: str, title: str, offset: int = 0) -> dict:
    return event(user, offset, SCREEN_VIEW, screen_name=CAMPAIGN, title=title)


def read_exported_rows(output_dir: Path) -> list[list[list[str]]]:
    """Return the rows of each wide export file, parsed with the standard library CSV reader."""
    files = []
    for path in (output_dir / "extra_features_wide_csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            files.append(list(csv.reader(file)))
    return files


@pytest.mark.parametrize("columns_per_group", [3, 2000])
def test_pivot_counts_all_views_and_fills_missing_with_zero(
    spark, awkward_data, columns_per_group
):
    wide_df = features.campaign_page_pivot(
        spark, awkward_data, columns_per_group=columns_per_group
    )
    titles = {field.name: field.metadata["title"] for field in wide_df.schema[2:]}
    assert len({name.lower() for name in titles}) == len(titles)
    assert list(titles.values()) == sorted(
        set(run_sql(CAMPAIGN_PAGE_VIEWS, awkward_data)["title"].to_pylist())
    )
    assert rows(wide_df, *KEY_COLUMNS) == rows(
        features.member_features(spark, awkward_data), *KEY_COLUMNS
    )
    long_df = wide_df.unpivot(KEY_COLUMNS, list(titles), "title", "views").replace(
        titles, subset="title"
    )
    assert_matches_sql(
        long_df.filter(~col("views").eqNullSafe(0)), CAMPAIGN_PAGE_VIEWS, awkward_data
    )


def test_pivot_columns_follow_requested_title_order(spark, awkward_data):
    wide_df = features.campaign_page_pivot(
        spark, awkward_data, ["never seen", "Sale", "Sale"]
    )
    assert [field.metadata["title"] for field in wide_df.schema[2:]] == [
        "never seen",
        "Sale",
    ]
    unseen_title_views, sale_views = wide_df.agg(
        *map(F.sum, wide_df.columns[2:])
    ).first()
    assert unseen_title_views == 0 < sale_views


@pytest.mark.parametrize("n_titles", [2, 40])
def test_pivot_scans_events_twice_and_prunes_partitions_by_group(
    spark, tmp_path, rows_read, capsys, n_titles
):
    events = [
        event("a"),
        event("b"),
        *(
            view("a", f"{page:02d}")
            for page in range(n_titles)
            for _ in range(page + 1)
        ),
    ]
    data_dir = write_tables(tmp_path / "data", app_events=events)
    output_dir = str(tmp_path / "pivot")
    wide_df = features.campaign_page_pivot(
        spark, data_dir, output_dir=output_dir, columns_per_group=2
    )
    assert rows(wide_df) == [
        ("a", day(0), *range(1, n_titles + 1)),
        ("b", day(0), *[0] * n_titles),
    ]

    last_group_df = features.stored_page_columns(spark, output_dir, [n_titles // 2 - 1])
    assert rows(last_group_df) == [
        ("a", day(0), n_titles - 1, n_titles),
        ("b", day(0), 0, 0),
    ]
    last_group_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*page_group", capsys.readouterr().out)
    assert rows_read["app_events"].value == 2 * len(events)


def test_multi_file_export_preserves_special_characters_with_identical_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(wide_csv, "FILE_BYTES", 500)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", 0)
    events = [
        *map(event, ["", *EDGE_CASE_TEXTS]),
        *(view(text, title) for text in EDGE_CASE_TEXTS for title in (text, "sale")),
    ]
    orders = [
        {"user_id": "", "ts": make_timestamp(0), "firstorder": True, "paid": True}
    ] * 3
    data_dir = write_tables(tmp_path / "data", app_events=events, shop_orders=orders)
    result_df = features.extra_features_wide_export(
        spark, data_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(result_df, EXTRA_FEATURES_WIDE_EXPORT, data_dir)

    files = read_exported_rows(tmp_path)
    titles = sorted(EDGE_CASE_TEXTS)
    assert len(files) > 2 and all(lines[0] == NAMED_COLUMNS + titles for lines in files)
    counts = {
        user: [str((title == user) + (title == "sale")) for title in titles]
        for user in EDGE_CASE_TEXTS
    }
    expected = [
        [user, str(day(0)), "0", "0", "0", *counts[user]] for user in EDGE_CASE_TEXTS
    ]
    expected.append(["", str(day(0)), "1", "0", "0", *"0" * len(titles)])
    assert sorted(record for lines in files for record in lines[1:]) == sorted(expected)


def test_rerun_overwrites_entire_export(spark, tmp_path):
    def run_export(first_day, last_day):
        return rows(
            features.extra_features_wide_export(
                spark, data_dir, first_day, last_day, str(tmp_path)
            )
        )

    data_dir = write_tables(
        tmp_path / "data", app_events=[event("a"), view("a", "x"), event("b", 1)]
    )
    assert run_export(None, day(0)) == [("a", day(0), 0, 0, 0, "1", "x")]
    assert run_export(day(1), None) == [("b", day(1), 0, 0, 0, "", None)]
    assert read_exported_rows(tmp_path) == [
        [NAMED_COLUMNS, ["b", str(day(1)), "0", "0", "0"]]
    ]
    assert run_export(day(2), None) == [] and read_exported_rows(tmp_path) == [
        [NAMED_COLUMNS]
    ]


def test_export_supports_more_titles_than_default_csv_column_limit(spark, tmp_path):
    titles = [f"page {i}" for i in range(21_000)]
    events = [
        event("a"),
        event("b"),
        *(view("a", title) for title in titles),
        view("b", "page 9999"),
    ]
    data_dir = write_tables(tmp_path, app_events=events)
    assert_matches_sql(
        features.extra_features_wide_export(spark, data_dir),
        EXTRA_FEATURES_WIDE_EXPORT,
        data_dir,
    )
