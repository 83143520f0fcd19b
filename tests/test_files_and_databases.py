"""Round trips through CSV files, zipped CSV exports and a JDBC database."""

import os
import zipfile

from cadenza.sources import files
from cadenza.sources.raw import CATALOG_TRACKS


def awkward_rows(spark):
    # Made-up text with the characters that break naive CSV handling.
    rows = [
        ("t1", "a,b", ' "quoted" ', "line\nbreak", 1.0000000000000002e-05, 3, True),
        ("t2", None, "", "  ", None, None, None),
        ("t3", "Café", "tab\there", "ends with space ", 2.5, -7, False),
    ]
    return spark.createDataFrame(
        rows, "track_id string, a string, b string, c string, d double, n int, f boolean"
    )


def test_csv_round_trip_keeps_values(spark, tmp_path):
    df = awkward_rows(spark)
    path = str(tmp_path / "stage")
    files.write_csv(df, path)
    files.write_csv(df, path)  # replacing earlier output
    back = files.read_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_empty_marts_keep_their_old_output(spark, tmp_path):
    full = awkward_rows(spark)
    files.write_marts_csv({"m": full}, str(tmp_path))
    written = files.write_marts_csv({"m": full.limit(0), "n": full}, str(tmp_path))
    assert written == ["n"]
    assert files.read_csv(spark, str(tmp_path / "mart_m"), full.schema).count() == 3


def test_zipped_csv_members_are_read(spark, tmp_path):
    names = CATALOG_TRACKS.fieldNames()
    rows = [
        {n: None for n in names} | {"row_index": str(i), "track_id": f"t{i}", "track_name": f"a, \"b\"\nc {i}", "artists": " x "}
        for i in range(25)
    ]
    import pandas as pd

    pdf = pd.DataFrame(rows, columns=names)
    folder = tmp_path / "zips"
    os.makedirs(folder)
    files.write_zipped_csv_members(pdf.iloc[:10], str(folder / "one.zip"), 3)
    files.write_zipped_csv_members(pdf.iloc[10:], str(folder / "two.zip"), 4)
    with zipfile.ZipFile(folder / "two.zip") as z:
        assert len(z.namelist()) == 4
    back = files.read_zipped_csv(spark, str(folder), CATALOG_TRACKS)
    got = {r.row_index: r for r in back.collect()}
    assert sorted(got) == list(range(25))
    assert got[3].track_name == 'a, "b"\nc 3' and got[3].artists == " x " and got[3].album_name is None


class Letters:
    """Stands in for a database's metadata."""

    def __init__(self, lower, upper):
        self.storesLowerCaseIdentifiers, self.storesUpperCaseIdentifiers = (lambda: lower), (lambda: upper)


def test_catalogue_job_reads_a_chart_with_other_headers(spark, tmp_path):
    from cadenza.plans import catalogue_job
    from cadenza.sources.raw import CATALOG_TRACKS

    # Made-up exports.
    track = dict.fromkeys(CATALOG_TRACKS.fieldNames(), "0.5") | {"track_id": "t1", "artists": "Mist", "track_name": "Song 1"}
    (tmp_path / "tracks.csv").write_text(",".join(track) + "\n" + ",".join(track.values()) + "\n")
    (tmp_path / "chart.csv").write_text('Track,Artist,Spotify Streams\nSong 1,Mist,"1,234"\n')
    terms = spark.createDataFrame([("Mist", "artist")], "term string, kind string")
    run = catalogue_job.run_catalogue_from_exports(spark, str(tmp_path / "tracks.csv"), str(tmp_path / "chart.csv"), terms, str(tmp_path / "out"))
    assert [(r.track_id, r.streams) for r in run.merged.collect()] == [("t1", 1234)]
