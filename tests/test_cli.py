"""Tests for the CLI, run in the test Spark session."""

import pytest

from clickflow.catalog import listed
from clickflow.cli import COMMAND_KINDS, build_parser, main
from clickflow.session import using_settings
from tests.support import DAY, MINUTE, START, StreamHarness, event, collect_sorted_rows


@pytest.fixture
def command(spark):
    def run(*args, **options):
        flags = (
            token
            for name, value in options.items()
            for token in (f"--{name.replace('_', '-')}", str(value))
        )
        with using_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
            main([*args, *flags])

    return run


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for args in [
        [],
        *([kind] for kind in COMMAND_KINDS),
        *([kind, name] for kind in COMMAND_KINDS for name in listed(kind)),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0
        assert "usage:" in capsys.readouterr().out


def test_stream_requires_source_target_and_checkpoint(capsys):
    with pytest.raises(SystemExit):
        main(["stream", "sessionize"])
    assert "--source, --target, --checkpoint" in capsys.readouterr().err


def test_query_accepts_options_and_writes_full_result(
    spark, command, odd_dir, odd_tables, tmp_path
):
    command(
        "query",
        "country_by_first_octet",
        "--countries",
        "SE",
        "NO",
        data_dir=odd_dir,
        output=tmp_path / "out",
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.count() == len(
        {row["event_id"] for row in odd_tables["shop_events"]}
    )
    assert collect_sorted_rows(output_df.select("country_code").distinct()) == [
        ("NO",),
        ("SE",),
        ("Unknown",),
    ]


def test_stream_writes_updates_to_console(spark, command, tmp_path, capsys):
    harness = StreamHarness(spark, tmp_path).deliver([event(sku="a")])
    log_path = tmp_path / "log"
    locations = {
        "source": harness.source,
        "target": "console",
        "checkpoint": harness.checkpoint,
    }
    command("stream", "follow_product_minutes", **locations, progress_log=log_path)
    assert f"|a|{START}|{START + MINUTE}|1|0|0|" in capsys.readouterr().out.replace(
        " ", ""
    )
    assert not spark.read.json(str(log_path)).isEmpty()


def test_stream_expire_replay_and_look_up_product_counts(
    spark, command, tmp_path, capsys
):
    harness = StreamHarness(spark, tmp_path).deliver(
        [event(sku="a"), event(DAY, sku="a")]
    )
    archive_path = tmp_path / "archive"

    def get_days_in_output():
        capsys.readouterr()
        command(
            "lookup",
            "minutes_of_product",
            "--salted",
            target=harness.target,
            product_id="a",
        )
        output = capsys.readouterr().out
        return [day for day in (0, 1) if str(START + day * DAY) in output]

    command(
        "stream",
        "count_products",
        "--salted",
        source=harness.source,
        target=harness.target,
        checkpoint=harness.checkpoint,
    )
    assert get_days_in_output() == [0, 1]
    command(
        "batch",
        "expire_dates",
        table=f"{harness.target}/salted_product_counts",
        before="2025-03-05",
    )
    assert get_days_in_output() == [1]
    command("batch", "load_archive", events=harness.source, archive=archive_path)
    dates = {"first": "2025-03-04", "last": "2025-03-04"}
    command(
        "batch",
        "replay_product_counts",
        "--salted",
        archive=archive_path,
        target=harness.target,
        **dates,
    )
    assert get_days_in_output() == [0, 1]
