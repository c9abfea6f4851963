import gzip
import os
from pathlib import Path

import pytest

from cohortlab.sources.snapshots import files_by_header, read_snapshot_tree, transcode_files


def test_rewritten_text_equals_its_source(spark, scratch_dir):
    # Names made up for the test; the second file is no valid UTF-8.
    texts = {2101: ("utf-8", "id,name\n" + "".join(f"{i},Zoë Ångström {i}\n" for i in range(3000))),
             2102: ("cp1252", "id,name\r\n" + "".join(f"{i},José “Pepe” €{i}\r\n" for i in range(3000))),
             2103: ("utf-8", "")}
    for year, (encoding, text) in texts.items():
        os.makedirs(f"{scratch_dir}/in/{year}")
        with open(f"{scratch_dir}/in/{year}/names.csv", "wb") as f:
            f.write(text.encode(encoding))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")  # several splits per file
    try:
        report = {r.period: r for r in transcode_files(
            spark, f"{scratch_dir}/in/*/names.csv", f"{scratch_dir}/out").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {y: (r.encoding, r.rows) for y, r in report.items()} == {
        2101: ("utf-8", 3000), 2102: ("cp1252", 3000)}
    for year in (2101, 2102):
        folder = f"{scratch_dir}/out/period={year}"
        part, = (n for n in os.listdir(folder) if n.startswith("part-"))
        with open(f"{folder}/{part}", encoding="utf-8", newline="") as f:
            assert f.read() == texts[year][1]


def test_files_with_different_headers_are_one_table(spark, scratch_dir):
    # Rows made up for the test.
    texts = {2101: "\ufeffPlayer_ID,Grade\n" + "".join(f"{i},{i % 90}\n" for i in range(200_000)),
             2102: "Grade,Player_ID,Note\r\n7,1,None\r\nx,2,late\r\n", 2103: "Player_ID,Grade\n5,50\n", 2104: ""}
    for year, text in texts.items():
        os.makedirs(f"{scratch_dir}/{year}")
        with open(f"{scratch_dir}/{year}/names.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    found = read_snapshot_tree(spark, scratch_dir, "names", {"player_id": "long", "grade": "int", "year": "int"})
    assert {r.year: r["count"] for r in found.groupBy("year").count().collect()} == {2101: 200_000, 2102: 2, 2103: 1}
    late = found.where("year > 2101").select("year", "player_id", "grade", "note").collect()
    assert {tuple(r) for r in late} == {(2102, 1, 7, None), (2102, 2, None, "late"), (2103, 5, 50, None)}
    with pytest.raises(Exception, match="other"):
        read_snapshot_tree(spark, scratch_dir, "other", {})


def test_headers_are_read_without_the_rest_of_the_file(spark, scratch_dir):
    # Made up for this test: a compressed file that was cut off, so reading it to its end fails.
    packed = gzip.compress(b"player_id,team\n" + b"".join(b"%d,%d\n" % (i, i * 7919 % 10007) for i in range(1_000_000)))
    folder = Path(scratch_dir, "2101")
    folder.mkdir()
    (folder / "records.csv.gz").write_bytes(packed[:len(packed) // 2])
    found = files_by_header(spark, f"{scratch_dir}/*/records.csv.gz")
    assert [(header, len(files)) for header, files in found.items()] == [("player_id,team", 1)]
