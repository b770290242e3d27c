"""End-to-end CLI tests, from feed ingestion to query results."""

from __future__ import annotations

import json

import pytest

from moodtide.cli import main
from tests.builders import at, minute, collect_sorted_rows, table, write_tables

# Synthetic test posts.
FEED = [
    {"id": 1, "text": "#Tea is good.", "ts": "2024-01-01T23:58:10Z"},
    {"id": 2, "text": "Tea is awful. Coffee is great!", "ts": "2024-01-01T23:59:30Z"},
    {"id": 3, "text": "Nothing tracked here", "ts": "2024-01-02T00:05:00Z"},
]


@pytest.fixture
def scoring_options(tmp_path):
    (tmp_path / "feed").mkdir()
    lines = (json.dumps({"lang": "en", "is_retweet": False, **post}) for post in FEED)
    (tmp_path / "feed" / "posts.json").write_text("\n".join(lines))
    lexicon_dir = write_tables(
        tmp_path, {"deletion_notices": [{"post_id": 1, "ts": at(0)}]}
    )
    track_options = ["--track", "tea", "--track", "coffee"]
    return ["--feed", f"{tmp_path}/feed", "--lexicon", lexicon_dir, *track_options]


def test_end_to_end_ingestion_reporting_and_export(
    spark, tmp_path, scoring_options, capsys
):
    store_options = ["--store", f"{tmp_path}/store", "--namespace", "one_process"]
    main(["run", *scoring_options, "--topics", f"{tmp_path}/topics", *store_options])

    main(["report", "hours", *store_options, "--output", f"{tmp_path}/hours"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/hours")) == [
        ("coffee", "2024010200", 1, 0.1, 0.115),
        ("tea", "2024010123", 1, 0.5, 0.7),
        ("tea", "2024010200", 1, 0.1, 0.115),
    ]

    main(["export", f"{tmp_path}/current.json", *store_options])
    exported = json.loads((tmp_path / "current.json").read_text())
    assert sorted(entry["keyword"] for entry in exported) == ["coffee", "tea"]

    main(
        [
            "maintain",
            *store_options,
            "--deletion-notices",
            f"{tmp_path}/deletion_notices.parquet",
        ]
    )
    main(["sql", "SELECT text FROM archived_posts", *store_options])
    output = capsys.readouterr().out
    assert FEED[1]["text"] in output and FEED[0]["text"] not in output


def test_standalone_streaming_services_match_backfill(
    spark, tmp_path, scoring_options, capsys
):
    topic_options = ["--topics", f"{tmp_path}/topics", "--topic", "moods"]
    streaming_options = ["--store", f"{tmp_path}/streamed", "--namespace", "streamed"]
    backfill_options = [
        "--store",
        f"{tmp_path}/backfilled",
        "--namespace",
        "backfilled",
    ]
    main(
        [
            "score",
            *scoring_options,
            *topic_options,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    main(["store", *topic_options, *streaming_options])
    main(["backfill", f"{tmp_path}/topics/moods/*", *backfill_options])

    outputs = []
    for store_options in (streaming_options, backfill_options):
        main(["report", "minutes", *store_options])
        main(["tables", *store_options, "--show", "99"])
        outputs.append(capsys.readouterr().out)
    assert outputs[0] == outputs[1]
    assert "2024-01-01 23:59:00" in outputs[0] and "rejected_messages" in outputs[0]


def test_charts_lookups_and_hourly_reports_work_after_retention(spark, store, tmp_path):
    rows = [
        minute(-3000, "1", 4, "rain"),
        minute(0, "-1", 5, "rain"),
        minute(1, "2", 1, "a.b, c"),
    ]
    store.history.load(table(spark, "keyword_history", rows))
    options = ["--store", store.root, "--namespace", store.namespace]
    main(["maintain", *options, "--minute-days", "2"])

    def run_query(*command):
        main([*command, *options, "--output", f"{tmp_path}/{command[0]}-{command[1]}"])
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/{command[0]}-{command[1]}")
        )

    assert [row[2] for row in run_query("report", "hours")] == [1, 4, 5]
    assert run_query("chart", "hours", "--keyword", "rain", "--keyword", "a.b, c") == [
        ("2023123022", 1, 1, None, None),
        ("2024010200", -1, -1, 2, 2),
    ]
    assert run_query("chart", "minutes", "--keyword", "rain")[0] == (
        "2024-01-02 00:00:00",
        -1,
        -1,
    )
    assert [
        row[5] for row in run_query("lookup", "rain", "2024-01-02", "2024-01-03")
    ] == [5]


def test_run_command_accepts_scoring_and_store_options(
    spark, tmp_path, scoring_options, capsys
):
    mention_post = {**FEED[0], "text": "@awful tea", "lang": "en", "is_retweet": False}
    (tmp_path / "feed" / "posts.json").write_text(json.dumps(mention_post))
    store_options = ["--store", f"{tmp_path}/store", "--namespace", "with_options"]
    options = [
        "--time",
        "processing",
        "--strip-mentions",
        "--failures",
        f"{tmp_path}/failures",
    ]
    main(
        [
            "run",
            *scoring_options,
            "--topics",
            f"{tmp_path}/topics",
            *store_options,
            *options,
        ]
    )
    main(
        [
            "sql",
            "SELECT concat(day > '20240102', ' ', sentiment) FROM keywords",
            *store_options,
        ]
    )
    assert "true 0.000" in capsys.readouterr().out
    assert (tmp_path / "failures").exists()


def test_runs_job_by_name(spark, odd_dir, tmp_path):
    main(["job", "lexicon_evaluation", odd_dir, "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 25
