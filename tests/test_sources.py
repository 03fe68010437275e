"""Reading real text files and zip deliveries."""

from __future__ import annotations

import io
import os
import zipfile

from trialworks.plans.archives import clean_archived_trials_from_lines
from trialworks.sources.archives import archive_errors, archive_lines, flagged_archive_lines, read_zipped_lines
from trialworks.sources.text_files import read_text_lines
from tests.test_trials import CASES, HEADER, case_line


def test_text_lines_round_trip(spark, tmp_path):
    files = {
        "registry/export_date=2024-01-05/studies_00000.tsv": b"h\r\nfirst\r\n\r\nthird\r\n",
        "registry/export_date=2024-02-05/studies_00000.tsv": b"h\nx\n\nlast without break",
        "registry/old/studies_00001.tsv": b"h\ronly cr\r",
        "empty.tsv": b"",
    }
    for rel, data in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    got = sorted(tuple(r) for r in read_text_lines(spark, str(tmp_path)).collect())
    expected = []
    for rel, data in files.items():
        text = data.decode()
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        expected += [(rel, i, v) for i, v in enumerate(lines)]
    assert got == sorted(expected)


def test_text_lines_numbered_across_blocks(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    (tmp_path / "big.tsv").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        df = read_text_lines(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        got = sorted((r.line_no, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == list(enumerate(lines))


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    studies = (HEADER + "\r\n" + "\r\n".join(case_line(c) for c in CASES) + "\r\n").encode()
    good = _zip({"studies.tsv": studies, "penalties.csv": b"a,b\n1,2"})
    header_only = _zip({"studies.tsv": (HEADER + "\n").encode()})
    truncated = good[: len(good) // 2]
    # Made-up damage for the test: flip bytes inside the compressed member data.
    corrupt = bytearray(good)
    for i in range(40, 60):
        corrupt[i] ^= 0xFF
    rows = [
        (1, "deliveries/a.zip", good),
        (2, "deliveries/b.zip", header_only),
        (3, "deliveries/c.zip", truncated),
        (4, "deliveries/d.zip", bytes(corrupt)),
        (5, "deliveries/e.zip", b"not a zip at all"),
    ]
    return spark.createDataFrame(rows, "archive_id long, path string, content binary")


def test_archive_lines_and_errors(spark):
    archives = _archives(spark)
    lines = archive_lines(archives)
    by_member = {}
    for r in lines.collect():
        by_member.setdefault((r.archive_id, r.member), []).append((r.line_no, r.value))
    assert set(by_member) == {(1, "studies.tsv"), (1, "penalties.csv"), (2, "studies.tsv")}
    assert sorted(by_member[(1, "penalties.csv")]) == [(0, "a,b"), (1, "1,2")]
    assert len(by_member[(1, "studies.tsv")]) == 1 + len(CASES)
    assert sorted(by_member[(2, "studies.tsv")]) == [(0, HEADER)]
    assert all(not v.endswith("\r") for rows in by_member.values() for _, v in rows)
    assert sorted(r.archive_id for r in archive_errors(archives).collect()) == [3, 4, 5]


def test_clean_archived_trials(spark):
    clean = clean_archived_trials_from_lines(flagged_archive_lines(_archives(spark)))
    assert sorted((r.archive_id, r.line_no) for r in clean.collect()) == [(1, i) for i in range(1, 7)]


def test_archive_member_summary(spark, tmp_path, monkeypatch):
    import trialworks.plans.archives as plan

    monkeypatch.setattr(plan, "read_table", lambda spark, d, name: _archives(spark))
    rows = {(r.archive_id, r.member): r for r in plan.archive_member_summary(spark, "unused").collect()}
    assert set(rows) == {(1, "studies.tsv"), (1, "penalties.csv"), (2, "studies.tsv")}
    studies = rows[(1, "studies.tsv")]
    assert (studies.n_lines, studies.n_header, studies.n_kept, studies.n_rejected) == (1 + len(CASES), 1, 6, 5)
    assert (rows[(2, "studies.tsv")].n_header, rows[(2, "studies.tsv")].n_kept) == (1, 0)
    assert rows[(1, "penalties.csv")].n_kept == 0


def test_read_zipped_lines_from_files(spark, tmp_path):
    (tmp_path / "x.zip").write_bytes(_zip({"studies.tsv": b"h\nrow\n"}))
    (tmp_path / "notes.txt").write_text("ignored")
    rows = read_zipped_lines(spark, str(tmp_path)).collect()
    assert sorted((r.member, r.line_no, r.value) for r in rows) == [("studies.tsv", 0, "h"), ("studies.tsv", 1, "row")]
    assert rows[0].path.endswith("x.zip")
    assert os.path.exists(tmp_path / "x.zip")
