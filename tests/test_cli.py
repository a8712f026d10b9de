import json

import pytest

from rollbook.cli import main
from rollbook.sources.tables import Table
from tests.support import day, write_download, format_roll_text, make_voter, zip_text


@pytest.fixture(scope="module")
def work_dir(spark, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("work"))
    existing_voter = make_voter(
        "settled", county_desc="ASH", party_cd="AMB", full_phone_number="100"
    )
    write_download(directory, day(1), "A", zip_text(format_roll_text([existing_voter])))
    write_download(
        directory,
        day(2),
        "B",
        zip_text(
            format_roll_text([existing_voter, make_voter("new", county_desc="ASH")])
        ),
    )
    write_download(directory, day(3), "C", zip_text("", member="other.txt"))
    main(["refresh", directory])
    return directory


PRECINCT = {"county_id": 1, "precinct_id": "01"}

EXPECTED_OUTPUTS = {
    "refresh": [
        {
            "archives_read": 0,
            "held_back": ["2024-01-03"],
            "changes_computed": [],
            "current_replaced": False,
        }
    ],
    "rejected": [{"source": "2024-01-03/volume 1.zip", "reason": "no member roll.txt"}],
    "unused": [],
    "counties": [{"county_id": 1, "county_name": "ASH"}],
    "parties": [{"party_cd": "AMB"}, {"party_cd": None}],
    "precincts --county 1": [{**PRECINCT, "precinct_desc": None}],
    "change-days --county 1": [{"county_id": 1, "delta_day": "2024-01-02", "freq": 1}],
    "change-days --county 1 --precinct 1": [],
    "stats --county 1 --precinct 01 --by race --no-has-phone": [
        {**PRECINCT, "freq": 1, "race": "U"}
    ],
}


@pytest.mark.parametrize("command", EXPECTED_OUTPUTS)
def test_command_prints_expected_report(work_dir, capsys, command):
    subcommand, *options = command.split()
    main([subcommand, work_dir, *options])
    assert [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ] == EXPECTED_OUTPUTS[command]


def test_extract_writes_changes_for_requested_date(work_dir, tmp_path):
    options = "--county 1 --date 2024-01-02 --columns ncid delta_date new_registration".split()
    main(["extract", work_dir, f"{tmp_path}/out", *options])
    (path,) = tmp_path.glob("out/*.csv")
    assert (
        path.read_bytes()
        == b"ncid,delta_date,new_registration\r\nnew,2024-01-02,true\r\n"
    )


def test_invalid_request_exits_with_error_message(work_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "extract",
                work_dir,
                f"{tmp_path}/out",
                "--county",
                "1",
                "--columns",
                "age",
            ]
        )
    assert "Unknown columns ['age']" in capsys.readouterr().err


def test_export_rejects_existing_output_directory(work_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["export", work_dir, str(tmp_path)])
    assert "exists already" in capsys.readouterr().err


def test_diff_prints_row_counts(spark, tmp_path, capsys):
    (tmp_path / "old.txt").write_text(format_roll_text([make_voter("V")]))
    (tmp_path / "new.txt").write_text(
        format_roll_text([make_voter("V"), make_voter("new")])
    )
    main(["diff", *(str(tmp_path / name) for name in ("old.txt", "new.txt", "out"))])
    assert json.loads(capsys.readouterr().out) == {
        "old_rows": 1,
        "new_rows": 2,
        "changed_rows": 1,
    }
    assert len(list(tmp_path.glob("out/*.csv"))) == 1


def test_query_by_name(spark, small_dir, tmp_path):
    main(["query", "snapshot_pairs", small_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").columns == [
        "snapshot_date",
        "previous_date",
    ]


def test_query_writes_side_output_to_keep_in_directory(spark, small_dir, tmp_path):
    options = [small_dir, f"{tmp_path}/out", "--keep-in", f"{tmp_path}/kept"]
    with pytest.raises(SystemExit):
        main(["query", "snapshot_pairs", *options])
    main(["query", "validate_snapshots", *options])
    assert Table(spark, f"{tmp_path}/kept").read().count() > 0


def test_restore_rebuilds_snapshot_from_packed_history(spark, work_dir, tmp_path):
    main(["pack", work_dir, f"{tmp_path}/packed"])
    main(["restore", f"{tmp_path}/packed", f"{tmp_path}/out", "--date", "2024-01-02"])
    restored_rows = spark.read.parquet(f"{tmp_path}/out").collect()
    assert sorted(row.ncid for row in restored_rows) == ["new", "settled"]


def test_export_partitions_by_county(work_dir, tmp_path):
    main(["export", work_dir, f"{tmp_path}/out"])
    assert {path.parent.name for path in tmp_path.glob("out/*/*.csv")} == {"county=1"}


def test_refresh_preserves_compacted_layout(spark, tmp_path, capsys):
    directory = str(tmp_path)
    for day_number in (1, 2):
        write_download(
            directory,
            day(day_number),
            str(day_number),
            zip_text(format_roll_text([make_voter(f"V{day_number}")])),
        )
    main(["refresh", directory])
    main(["compact", directory])
    report = json.loads(capsys.readouterr().out.splitlines()[-1])
    assert report == {
        "delta_date": "2024-01-02",
        "freq": 1,
        "precincts": 1,
        "files_after": 1,
    }

    write_download(
        directory, day(3), "3", zip_text(format_roll_text([make_voter("V3")]))
    )
    main(["refresh", directory])
    main(["change-days", directory, "--county", "1"])
    days = [
        json.loads(line)["delta_day"]
        for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert days == ["2024-01-02", "2024-01-03"]
    assert not list(tmp_path.glob("changes/**/county_id=*"))


def test_refresh_supports_member_encoding_and_compact_options(spark, tmp_path, capsys):
    text = format_roll_text([make_voter("V", county_desc="ŁĄKA")])
    write_download(tmp_path, day(1), "A", zip_text(text.encode(), member="state.tsv"))
    main(["refresh", str(tmp_path)])
    assert json.loads(capsys.readouterr().out)["held_back"] == ["2024-01-01"]

    main(
        [
            "refresh",
            str(tmp_path),
            *"--member state.tsv --encoding utf-8 --compact".split(),
        ]
    )
    main(["counties", str(tmp_path)])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["county_name"] == "ŁĄKA"
    assert not list(tmp_path.rglob("county_id=*"))


@pytest.mark.parametrize("encoding", ["utf-16", "no such encoding"])
def test_unsupported_encoding_exits_without_rejecting_archives(
    spark, tmp_path, capsys, encoding
):
    with pytest.raises(SystemExit):
        main(["refresh", str(tmp_path), "--encoding", encoding])
    assert "ASCII-compatible" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())
