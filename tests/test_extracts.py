"""Tests for CSV file ingestion and the source cache. All records, valid or malformed, are synthetic."""

import csv
import gzip
import io
import os
import random
from datetime import datetime

import pytest

from staycast.errors import DeliveryError
from staycast.io import scratch
from staycast.io.versions import VersionStore
from staycast.plans.extracts import (
    check_extract_headers,
    ingest_extracts,
    inspect_deliveries,
)
from staycast.sources import cache, multiline
from staycast.sources.cache import load_sources
from staycast.sources.extracts import (
    MULTI_LINE_SETTING,
    TIME_FORMAT_SETTING,
    IngestedTables,
)


def write_file(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path


def test_records_are_numbered_sequentially_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    records = "".join(
        f"{n},F,2050-01-01\r\n" + "\r\n" * (n % 7 == 0) for n in range(1, 801)
    )
    write_file(
        tmp_path / "PATIENTS.csv",
        "\ufeff" + " \r\n" * 400 + "subject_id,gender,dob\r\n" + records,
    )
    rows = ingest_extracts(session, str(tmp_path)).collect()
    assert sorted((row.folder, row.record_no, row.subject_id) for row in rows) == [
        ("", n, n) for n in range(1, 801)
    ]


def test_rejects_invalid_input_and_parses_valid_records_in_file_order(spark, tmp_path):
    data_dir = tmp_path / "my data (new)"
    out_dir = str(tmp_path / "out")
    write_file(
        data_dir / "b" / "PATIENTS.csv",
        "dob,SUBJECT_ID,gender\n,4,M\nsoon,x,F\n2050-13-01,5,F\n,6,F,\n,3",
    )
    write_file(data_dir / "a" / "PATIENTS.csv", "subject_id,gender,dob\n9,F,\n")
    write_file(
        data_dir / "a" / "ADMISSIONS.csv",
        "subject_id,Hadm_Id,admittime,dischtime\n1,2,,\n",
    )
    write_file(data_dir / "a" / "PATIENTS.csv.bak", "subject_id,gender,dob\n8,F,\n")
    ingest_extracts(spark, str(data_dir), out_dir)

    tables = IngestedTables(spark, [VersionStore(spark, out_dir).latest()])
    patients_df = tables.source("patients")
    assert patients_df.columns == ["row_id", "subject_id", "gender", "dob"]
    assert [(row.subject_id, row.gender) for row in sorted(patients_df.collect())] == [
        (9, "F"),
        (4, "M"),
        (3, None),
    ]
    assert tables.source("admissions").count() == 0
    assert tables.refused_files().collect() == [
        ("a", "ADMISSIONS.csv", ["hadm_id", "hospital_expire_flag"])
    ]
    assert sorted(row[2:] for row in tables.rejected_records().collect()) == [
        (2, "bad_number", "subject_id", "soon,x,F"),
        (3, "bad_time", "dob", "2050-13-01,5,F"),
        (4, "surplus_fields", None, ",6,F,"),
    ]


def test_cache_skips_unchanged_files_and_reloads_only_changed_source(spark, tmp_path):
    data_dir = str(tmp_path / "data")
    cache_dir = str(tmp_path / "cache")
    patients_path = write_file(
        tmp_path / "data" / "PATIENTS.csv", "subject_id,gender,dob\n1,F,\n"
    )
    labs_path = write_file(
        tmp_path / "data" / "LABEVENTS.csv",
        "subject_id,hadm_id,charttime,itemid,value\n1,2,,3,old\n",
    )
    assert not any(
        source.from_cache
        for source in load_sources(spark, data_dir, cache_dir).values()
    )

    original_stat = patients_path.stat()
    patients_path.write_text("x" * original_stat.st_size)
    os.utime(patients_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    labs_path.write_text(labs_path.read_text().replace("old", "newer"))
    sources = load_sources(spark, data_dir, cache_dir)
    assert [name for name, source in sources.items() if not source.from_cache] == [
        "labevents"
    ]
    assert sources["patients"].rows.first().gender == "F"
    assert [row.value for row in sources["labevents"].rows.collect()] == ["newer"]


def test_custom_timestamp_format_is_applied_and_invalidates_cache(spark, tmp_path):
    session = spark.newSession()
    data_dir = str(tmp_path / "data")
    cache_dir = str(tmp_path / "cache")
    records = '1,F,2050-03-04\n2,F,"04/03/2050, 02:30"\n3,F,"31/02/2050, 02:30"\n4,F,\n'
    write_file(tmp_path / "data" / "PATIENTS.csv", "subject_id,gender,dob\n" + records)

    def load_birth_dates():
        return dict(
            load_sources(session, data_dir, cache_dir)["patients"]
            .rows.select("subject_id", "dob")
            .collect()
        )

    assert load_birth_dates() == {1: datetime(2050, 3, 4), 4: None}
    session.conf.set(TIME_FORMAT_SETTING, "dd/MM/yyyy, HH:mm")
    assert load_birth_dates() == {
        1: datetime(2050, 3, 4),
        2: datetime(2050, 3, 4, 2, 30),
        4: None,
    }


def test_incomplete_entry_is_a_cache_miss(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    cache_dir = str(tmp_path / "cache")
    write_file(tmp_path / "data" / "PATIENTS.csv", "subject_id,gender,dob\n1,F,\n")
    ingest_files = cache.ingest_files

    def ingest_then_raise(*args):
        ingest_files(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cache, "ingest_files", ingest_then_raise)
        load_sources(spark, data_dir, cache_dir)
    patients = load_sources(spark, data_dir, cache_dir)["patients"]
    assert not patients.from_cache
    assert patients.rows.count() == 1


def test_every_file_is_loaded_or_reported_regardless_of_directory_name(
    spark, tmp_path, caplog
):
    data_dir = tmp_path / "data"
    out_dir = str(tmp_path / "out")
    folders = ["_late", ".hidden", "a/_b", "wild[*]{x}"]
    for folder in folders:
        write_file(
            data_dir / folder / "PATIENTS.csv", "\ufeffsubject_id,gender,dob\n1,F,\n"
        )
    (data_dir / "_late" / "LABEVENTS.csv.gz").write_bytes(
        gzip.compress(b"subject_id,hadm_id,charttime,itemid,value\n")
    )
    assert sorted(
        row.folder for row in ingest_extracts(spark, str(data_dir), out_dir).collect()
    ) == sorted(folders)
    assert IngestedTables(
        spark, [VersionStore(spark, out_dir).latest()]
    ).stray_files().collect() == [("_late", "LABEVENTS.csv.gz")]
    assert "_late/LABEVENTS.csv.gz" in caplog.text
    header_checks_df = check_extract_headers(spark, str(data_dir)).select(
        "folder", "accepted", "n_records"
    )
    assert sorted(header_checks_df.collect()) == [
        (folder, True, 1) for folder in sorted(folders)
    ]


def test_inspect_deliveries_reports_status_per_file(spark, tmp_path):
    header = "subject_id,hadm_id,charttime,itemid,value\n"
    valid_files = {
        "CHARTEVENTS.csv": header,
        "LABEVENTS.csv": header,
        "PATIENTS.csv": "subject_id,gender,dob\nx\n",
    }
    valid_files |= {
        "ADMISSIONS.csv": "subject_id,hadm_id,admittime,dischtime,hospital_expire_flag",
        "_notes": "",
    }
    for name, text in valid_files.items():
        write_file(tmp_path / "_good" / name, text)
    assert inspect_deliveries(spark, str(tmp_path), strict=True).count() == 5

    invalid_files = {
        "CHARTEVENTS.csv": "",
        "LABEVENTS.csv": " \n",
        "PATIENTS.csv": "subject_id",
        "admissions.csv": "x",
    }
    for name, text in invalid_files.items():
        write_file(tmp_path / "bad" / name, text)
    (tmp_path / "none").mkdir()
    assert sorted(inspect_deliveries(spark, str(tmp_path)).collect()) == [
        *(
            ("_good", name, "stray" if name == "_notes" else "ok", [], True)
            for name in sorted(valid_files)
        ),
        ("bad", "ADMISSIONS.csv", "missing", [], False),
        ("bad", "CHARTEVENTS.csv", "empty", [], False),
        ("bad", "LABEVENTS.csv", "empty", [], False),
        ("bad", "PATIENTS.csv", "refused", ["gender", "dob"], False),
        ("bad", "admissions.csv", "stray", [], False),
        *(("none", name, "missing", [], False) for name in sorted(valid_files)[:4]),
    ]
    with pytest.raises(
        DeliveryError,
        match="bad/ADMISSIONS.csv is missing.*bad/PATIENTS.csv lacks the required column gender, dob",
    ):
        inspect_deliveries(spark, str(tmp_path), strict=True)


def test_quoted_newlines_are_preserved_across_split_boundaries(spark, tmp_path):
    session = spark.newSession()
    rng = random.Random(0)
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    session.conf.set(MULTI_LINE_SETTING, "true")

    def generate_text():
        return "x" * rng.randrange(2) + "".join(
            rng.choices('"",,\n\n\n\r \\é', k=rng.choice([1, 3, 12]))
        )

    rows = [(generate_text(), n, "", generate_text()) for n in range(1, 301)] + [
        ("", 301, "", "long\n\n" * 300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("note", "subject_id", "dob", "gender"), *rows[:100], (), *rows[100:]]
    )
    write_file(tmp_path / "PATIENTS.csv", buffer.getvalue() + ',302,,5" tall\n,303,,F')
    actual_df = ingest_extracts(session, str(tmp_path)).select(
        "record_no", "subject_id", "gender"
    )
    expected = [
        *((n, n, gender) for _, n, _, gender in rows),
        (302, 302, '5" tall'),
        (303, 303, "F"),
    ]
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize(
    "multi_line, limit, loaded, set_aside",
    [
        (False, 99, [1, 4], ['2,"two', 'lines",2050-01-01', '3,"never']),
        (True, 99, [1, 2], ['3,"never\n4,M,']),
        (True, 10, [1], ['2,"two', '3,"never']),
    ],
)
def test_partial_records_are_rejected(
    spark, tmp_path, monkeypatch, multi_line, limit, loaded, set_aside
):
    monkeypatch.setattr(multiline, "MAX_RECORD_BYTES", limit)
    write_file(
        tmp_path / "data/PATIENTS.csv",
        'subject_id,gender,dob\n1,F,\n2,"two\nlines",2050-01-01\n3,"never\n4,M,\n',
    )
    records_df = ingest_extracts(
        spark, str(tmp_path / "data"), str(tmp_path / "out"), multi_line
    )
    assert sorted(row.subject_id for row in records_df.collect()) == loaded
    rejected = sorted(
        IngestedTables(spark, [VersionStore(spark, str(tmp_path / "out")).latest()])
        .rejected_records()
        .collect()
    )
    assert [row.line_text for row in rejected] == set_aside
    assert rejected[-1].reason == "broken_quotes"


def test_multiline_records_are_written_once_without_shuffle_across_arrow_batches(
    spark, tmp_path, monkeypatch, capsys
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")

    def write_table_spy(df, *args, write_table=scratch.write_table):
        written_df = write_table(df, *args)
        if written_df.count() > 50:
            df.explain()
            plans.append(capsys.readouterr().out)
        return written_df

    monkeypatch.setattr(scratch, "write_table", write_table_spy)
    genders = {
        subject_id: "F" if subject_id % 20 else "a\n\nb\n" * 3
        for subject_id in range(1, 61)
    }
    records = "".join(
        f'{subject_id},"{gender}",\n' for subject_id, gender in genders.items()
    )
    write_file(tmp_path / "PATIENTS.csv", "subject_id,gender,dob\n" + records)
    actual_df = ingest_extracts(session, str(tmp_path), multi_line=True)
    assert sorted(actual_df.select("record_no", "gender").collect()) == list(
        genders.items()
    )
    assert len(plans) == 1 and "Exchange" not in plans[0]
