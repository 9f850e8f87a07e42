"""Tests for reading landed files: unusual names, CSV edge cases and files that Spark skips."""

from random import Random
from urllib.parse import quote

import pytest

from fixlake.operators.numbering import number_by_split
from fixlake.runtime.bounds import create_local_df
from fixlake.runtime.scratch import Scratch
from fixlake.sources.configs import CSV, TEXT, ExchangeConfig, Mirror
from fixlake.sources.files import HiddenFiles, read_files, read_log_tree, stream_files
from fixlake.sources.lines import parse_csv_records
from tests.comparing import assert_same_rows
from tests.made_up.files import LandingZone
from tests.plain import wire


@pytest.fixture
def site(tmp_path):
    return LandingZone(tmp_path, "unused")


def run_stream_and_read_output(spark, site, config):
    writer = stream_files(spark, [config]).writeStream.trigger(availableNow=True)
    writer.start(
        f"{site.folder}/out", checkpointLocation=f"{site.folder}/seen"
    ).awaitTermination()
    return spark.read.parquet(f"{site.folder}/out")


def test_csv_parsing_is_consistent_across_files_streams_and_tables(spark, site):
    rng = Random(1)
    lines = [
        'x,"\\"",y',
        'x,"ab" ,y',
        'x,"ab"cd,y',
        " \t",
        '"opens,b',
        "#x, y ",
        "\0,\0a\0",
    ]
    lines += [
        "".join(rng.choices('""\\,, aé#\0', k=rng.randrange(12))) for _ in range(2000)
    ]
    site.land("in/a.csv", lines)
    pattern = f"{site.folder}/in/*"
    config = ExchangeConfig(
        "A", source_format=CSV, source_path=pattern, csv_fix_column="_c1"
    )
    expected = [
        [*wire.split_csv_line(line), ""][1] or None
        for line in lines
        if wire.trimmed(line)
    ]
    assert expected[:3] == ['"', "ab ", "abcd"]
    with Scratch(spark) as scratch:
        numbered_df = number_by_split(read_files(spark, [config]), scratch).rows
        assert_same_rows(
            numbered_df.select("row_num", "fix_message"), enumerate(expected, start=1)
        )
    schema = "exchange_name string, file_path string, line_text string"
    lines_df = create_local_df(spark, [("A", "a.csv", line) for line in lines], schema)
    for df in (
        parse_csv_records(lines_df, [config]),
        run_stream_and_read_output(spark, site, config),
    ):
        assert_same_rows(df.select("fix_message"), zip(expected))


def test_reads_hidden_directories_and_paths_with_colons(spark, site):
    paths = ["_late/d.log", ".day/e.log", "plain/o_10:30.log"]
    for path in paths:
        site.land(path, [path])
    config = ExchangeConfig("A", source_path=f"{site.folder}/*/*.log")
    for df in (
        read_files(spark, [config]),
        run_stream_and_read_output(spark, site, config),
    ):
        expected = [(f"{site.folder}/{path}", path) for path in paths]
        assert_same_rows(df.select("file_path", "fix_message"), expected)


@pytest.mark.parametrize("name", ["_b.log", ".c.log", "d.log._COPYING_"])
def test_raises_when_spark_would_skip_a_matching_file(spark, site, name):
    for file_name, lines in {
        "a.log": ["one"],
        "_empty.log": [],
        "_notes.txt": ["unselected"],
    }.items():
        site.land(f"in/{file_name}", lines)
    configs = [ExchangeConfig("A", source_path=f"{site.folder}/in/*.log*")]
    assert read_files(spark, configs).count() == 1
    site.land(f"in/{name}", ["two"])
    for reader in (read_files, stream_files):
        with pytest.raises(HiddenFiles, match=name):
            reader(spark, configs)
    with pytest.raises(HiddenFiles, match="_notes.txt"):
        read_log_tree(spark, Mirror(str(site.folder)))


@pytest.mark.parametrize("source_format", [TEXT, CSV])
def test_mirror_makes_any_file_name_readable(spark, site, source_format):
    names = [
        "1/_b.log",
        "1/.c.log",
        "_late/d.log",
        "1/o_10:30.log",
        "1/o.log.gz",
        "1/skipped",
    ]
    for name in names:
        site.land(
            f"copies/{quote(f'/in/{name}', safe='')}.txt", ["\ufeff\ufeffone", name]
        )
    config = ExchangeConfig(
        "A",
        source_format=source_format,
        source_path="/in/*/*.log*",
        csv_fix_column="_c0",
        mirror=Mirror(
            f"{site.folder}/copies", "url_decode(substring_index({}, '.txt', 1))"
        ),
    )
    expected = [
        (f"/in/{name}", line) for name in names[:-1] for line in ("\ufeffone", name)
    ]
    for df in (
        read_files(spark, [config]),
        run_stream_and_read_output(spark, site, config),
    ):
        assert_same_rows(df.select("file_path", "fix_message"), expected)
