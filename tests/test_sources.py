"""Tests for the table store, scratch storage and file readers. Malformed inputs are synthetic."""

from __future__ import annotations

import csv
import io
import json
import shutil
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from bondmill.concurrency import run_concurrently_on_frames
from bondmill.model import CUSTOMERS, PRIZES
from bondmill.session import temporary_settings
from bondmill.sources import csv_records
from bondmill.sources.csv_files import CsvFolder, read_csv, write_csv
from bondmill.sources.csv_records import read_csv_by_header, read_records
from bondmill.sources.csv_text import FILE_SCHEMA, parse_records
from bondmill.sources.delivery import read_delivery
from bondmill.sources.jdbc import read_database_table
from bondmill.sources.rate_answers import RESPONSE_SCHEMA, parse_responses
from bondmill.sources.replay import split_into_ranges
from bondmill.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from bondmill.sources.store import TableStore
from tests.compare import assert_same_rows, collect_rows
from tests.tables import make_df

SPECIAL_CHARS = [
    "a",
    " ",
    "\t",
    '"',
    ",",
    "\\",
    "\n",
    "\r\n",
    "#",
    "\xa0",
    "é",
    "'",
    "🍀",
    ";",
]


def random_special_text(rng: Random, min_length: int) -> str:
    return "".join(rng.choices(SPECIAL_CHARS, k=rng.randint(min_length, 5)))


def test_changes_are_isolated_until_published_and_old_releases_stay_readable(
    spark, store
):
    with store.change() as release:
        release.replace("a", spark.range(1))
    previous_release = store.latest()
    with store.change() as release:
        release.replace("a", release.read("a").selectExpr("id + 5 AS id"))
        release.replace("b", spark.range(2))
        assert store.latest().tables == previous_release.tables
    reopened = TableStore(spark, store.root)
    assert (collect_rows(reopened.read("a")), reopened.read("b").count()) == ([(5,)], 2)
    assert collect_rows(previous_release.read("a")) == [(0,)]


def test_failed_transaction_publishes_nothing(spark, store):
    with pytest.raises(Exception, match="made-up failure"), store.change() as release:
        release.replace("a", spark.range(1))
        release.replace(
            "b",
            spark.range(1).selectExpr(
                "CAST(raise_error('made-up failure') AS int) AS x"
            ),
        )
    assert store.latest().tables == {}


def test_second_concurrent_writer_fails_to_publish(spark, store):
    first_release = store.latest()
    second_release = store.latest()
    first_release.replace("a", spark.range(1))
    store.publish(first_release)
    with pytest.raises(FileExistsError):
        store.publish(second_release)
    assert list(store.latest().tables) == ["a"]


def test_added_columns_are_null_in_existing_rows_and_survive_truncation(spark, store):
    release = store.latest()
    release.replace("t", spark.range(1))
    release.ensure("t", {"nome": "string", "id": "bigint"})
    release.append(
        "t",
        spark.createDataFrame(
            [(1, "x", "dropped")], "id int, nome string, other string"
        ),
    )
    assert_same_rows(collect_rows(release.read("t")), [(0, None), (1, "x")])
    release.truncate("t")
    assert (release.read("t").columns, release.read("t").count()) == (["id", "nome"], 0)


def test_copied_store_reads_its_own_files_and_can_be_compacted(spark, store, tmp_path):
    with store.change() as release:
        release.replace("t", spark.range(2))
        release.append("t", spark.range(2, 4))
    store_copy = TableStore(
        spark, str(shutil.copytree(urlparse(store.root).path, tmp_path / "copy"))
    )
    assert all("/copy/" in file for file in store_copy.read("t").inputFiles())
    with store_copy.change() as release:
        release.compact("t")
    assert len(store_copy.read("t").inputFiles()) == 1
    assert sorted(collect_rows(store_copy.read("t"))) == [(0,), (1,), (2,), (3,)]


def test_unused_folders_lists_only_unreferenced_folders(spark, store):
    with store.change() as release:
        release.replace("t", spark.range(2))
    replaced_folders = list(release.tables["t"].folders)
    with store.change() as release:
        release.replace_partitions("t", spark.range(1, 3), "id")
    assert sorted(collect_rows(store.read("t"))) == [(0,), (1,), (2,)]
    assert store.unused_folders() == replaced_folders


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    def get_data_folder(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_folder = get_data_folder(materialize(spark.range(1)))
    with scratch_scope():
        scoped_folder = get_data_folder(
            run_concurrently_on_frames(
                {1: spark.range(1)}, lambda _, df: materialize(df)
            )[1]
        )
        assert scoped_folder.exists()
    assert unscoped_folder.exists() and not scoped_folder.exists()


def test_cluster_requires_configured_checkpoint_folder():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={CHECKPOINT_SETTING: "hdfs:///shared"}, sparkContext=cluster_context
    )
    assert get_checkpoint_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = Random(1)
    schema = {"id": "bigint", "a": "string", "b": "string", "day": "date"}
    rows = [
        (n, random_special_text(rng, 1), random_special_text(rng, 1), date(2024, 2, 29))
        for n in range(3_000)
    ]
    rows += [
        (-1, "x" * 200_000, "nan", date(1, 1, 1)),
        (-2, "007", "\r", None),
        (None, None, None, None),
    ]
    write_csv(
        make_df(spark, schema, [dict(zip(schema, row)) for row in rows]),
        str(tmp_path / "out"),
    )
    assert_same_rows(
        collect_rows(read_csv(spark, [str(tmp_path / "out")], schema)), rows
    )


def test_infers_csv_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,valor,nome\n1,2.5,x\n")
    inferred_df = read_csv_by_header(spark, str(tmp_path / "a.csv"), infer_types=True)
    assert inferred_df.dtypes == [
        ("id", "int"),
        ("valor", "double"),
        ("nome", "string"),
    ]


def test_delivery_columns_are_matched_by_name(spark, tmp_path):
    text = '\ufeffnome,obs,idade,id\r\n" Ana, ""A""\nB",x,41.0,7\r\n\r\nBia,y,, 8\r\n'
    (tmp_path / "clientes.csv").write_bytes(text.encode())
    customers_df = read_delivery(spark, str(tmp_path), [CUSTOMERS])[CUSTOMERS]
    assert customers_df.columns == list(CUSTOMERS.raw_layout)
    assert_same_rows(
        collect_rows(customers_df.select("linha", "id", "nome", "idade", "estado")),
        [(1, 7, ' Ana, "A"\nB', 41, None), (2, 8, "Bia", None, None)],
    )


def test_records_are_numbered_in_part_file_name_order(spark, tmp_path):
    (tmp_path / "premios.csv").mkdir()
    for name, ids in (("b", range(3, 500)), ("a", range(1, 3)), ("c", range(500, 510))):
        (tmp_path / "premios.csv" / name).write_text("\n".join(["id", *map(str, ids)]))
    prizes_df = read_delivery(spark, str(tmp_path), [PRIZES])[PRIZES]
    assert sorted(collect_rows(prizes_df.select("linha", "id"))) == [
        (n, n) for n in range(1, 510)
    ]


@pytest.mark.parametrize("name", ['Ana ""A"", B', "Ana\nB"])
def test_large_file_is_split_across_partitions_even_with_multiline_fields(
    spark, tmp_path, name
):
    path = tmp_path / "clientes.csv"
    names = [name if n % 10 == 0 else "Bia" for n in range(1, 1_001)]
    path.write_text(
        "".join(["id,nome\n", *(f'{n},"{text}"\n' for n, text in enumerate(names, 1))])
    )
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "2000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, split_settings):
        num_partitions = (
            read_csv_by_header(spark, str(path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
        )
        customers_df = read_delivery(spark, str(tmp_path), [CUSTOMERS])[CUSTOMERS]
    assert num_partitions > 1
    expected = [(n, n, text.replace('""', '"')) for n, text in enumerate(names, 1)]
    assert sorted(collect_rows(customers_df.select("linha", "id", "nome"))) == expected


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_parsed_records_are_independent_of_split_size(spark, tmp_path, split_bytes):
    rng, buffer = Random(3), io.StringIO()
    rows = [
        [random_special_text(rng, 0), random_special_text(rng, 0)] for _ in range(400)
    ]
    rows[200][0] = "a field\n\nlonger than a split, " * 80
    for fields in [["a\nb", "c"], *rows]:
        buffer.write(rng.choice(["", "", "\n", "  \r\n"]))
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(fields)
    (tmp_path / "a.csv").write_bytes(
        ("\n" * 900 + buffer.getvalue() + '5" disk,"x\ny"\nlast,3"').encode()
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        records = read_records(spark, str(tmp_path / "a.csv"))
    assert records.header == ["a\nb", "c"]
    assert sorted(collect_rows(records.rows)) == list(
        enumerate([*rows, ['5" disk', "x\ny"], ["last", '3"']], 1)
    )


def test_single_line_records_are_numbered_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(csv_records, "materialize", explain_and_materialize)
    (tmp_path / "a.csv").write_text(
        "".join(["id,nome\n", *(f'{n},"A, ""B"""\n' for n in range(1, 501))])
    )
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records_df = explain_and_materialize(
            read_records(spark, str(tmp_path / "a.csv")).rows
        )
    assert sorted(collect_rows(records_df)) == [
        (n, [str(n), 'A, "B"']) for n in range(1, 501)
    ]
    assert "partitioning(" not in capsys.readouterr().out


def test_multiline_field_with_embedded_csv_can_span_splits(spark, tmp_path):
    embedded_csv = "1,2\n" * 200
    rows = [[str(n), embedded_csv if n % 150 == 70 else "x"] for n in range(400)]
    for name, part_rows in (("a", rows[:221]), ("b", []), ("c", rows[221:])):
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([["id", embedded_csv], *part_rows])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        records = read_records(spark, str(tmp_path))
    assert records.header == ["id", embedded_csv]
    assert sorted(collect_rows(records.rows)) == list(enumerate(rows, 1))


@pytest.mark.parametrize(
    "text, header", [("", []), ("\n \n", []), ("id,valor", ["id", "valor"])]
)
def test_empty_or_header_only_file_yields_no_records(spark, tmp_path, text, header):
    (tmp_path / "a.csv").write_text(text)
    records = read_records(spark, str(tmp_path / "a.csv"))
    assert (records.header, records.rows.count()) == (header, 0)


@pytest.mark.parametrize(
    "parts, complaint",
    [
        (['id\n"1\n2\n'], "never closed"),
        (["id\n1", "valor\n1"], "different headers"),
        (["id\r1\r"], "LF or CRLF"),
    ],
)
def test_malformed_csv_is_rejected(spark, tmp_path, parts, complaint):
    for part_index, text in enumerate(parts):
        (tmp_path / str(part_index)).write_bytes(text.encode())
    with pytest.raises(Exception, match=complaint):
        read_records(spark, str(tmp_path))


def test_failed_publish_leaves_output_folder_unchanged(spark, tmp_path):
    folder = CsvFolder(spark, str(tmp_path / "out"))
    folder.publish({"a.csv": spark.range(1)}, single_files=True)
    failing_df = spark.range(1).selectExpr(
        "CAST(raise_error('made-up failure') AS int) AS x"
    )
    with pytest.raises(Exception, match="made-up failure"):
        folder.publish({"a.csv": spark.range(2), "b.csv": failing_df})
    assert {path.name: path.read_text() for path in (tmp_path / "out").iterdir()} == {
        "a.csv": "id\n0\n"
    }


@pytest.mark.parametrize(
    "record, complaint",
    [
        ('1,"12,50"', "valor is not a"),
        ("1.5,2", "id is not a"),
        ("1,2,3", "premios.csv"),
    ],
)
def test_read_delivery_raises_on_malformed_record(spark, tmp_path, record, complaint):
    (tmp_path / "premios.csv").write_text(f"id,valor\n{record}\n")
    with pytest.raises(Exception, match=complaint):
        read_delivery(spark, str(tmp_path), [PRIZES])[PRIZES].collect()


def test_parse_records_matches_python_csv_module(spark):
    rng, files, expected = Random(2), [], []
    for file_id in range(200):
        rows = [
            [random_special_text(rng, 0) for _ in range(rng.randint(1, 4))]
            for _ in range(5)
        ]
        if file_id == 0:
            rows += [['"' * 100_000, "x" * 100_000], ["a"] * 20_000, *([["b"]] * 5_000)]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(rows)
        files.append({"arquivo_id": file_id, "conteudo": buffer.getvalue()})
        expected += [
            (file_id, rows[0], record_no, fields)
            for record_no, fields in enumerate(rows[1:], start=1)
        ]
    parsed_df = parse_records(make_df(spark, FILE_SCHEMA, files))
    assert_same_rows(
        collect_rows(parsed_df.select("arquivo_id", "header", "record_no", "fields")),
        expected,
    )


def test_parse_responses_skips_invalid_elements_and_drops_malformed_bodies(spark):
    valid = '{"data": "02/01/2024", "valor": 1.5e1}'
    bodies = [
        f'[{{"a": 1, "a": 2}}, 3, {valid}]',
        valid,
        f"[{valid},]",
        f"[{valid}]}}",
        f"[{valid}], [1]",
    ]
    bodies += [
        f'[{valid}, {{"valor": NaN}}]',
        f'[{valid}], "more": []',
        f"[{valid}]}} []",
    ]
    responses = [
        {"resposta_id": n, "serie": 12, "http_status": 200, "corpo": body}
        for n, body in enumerate(bodies)
    ]
    assert collect_rows(
        parse_responses(make_df(spark, RESPONSE_SCHEMA, responses))
    ) == [(0, 3, 12, date(2024, 1, 2), 15.0)]


def test_parse_responses_allows_duplicate_extra_keys_but_skips_stringified_objects(
    spark,
):
    fields = '"data": "02/01/2024", "valor": 1.5'
    elements = [
        f'{{{fields}, "x": 1, "x": "\\\\"}}',
        json.dumps(f"{{{fields}}}"),
        f'{{"x": {{"y": 1, "y": 2}}, {fields}}}',
    ]
    response = {
        "resposta_id": 1,
        "serie": 12,
        "http_status": 200,
        "corpo": f"[{', '.join(elements)}]",
    }
    observations_df = parse_responses(make_df(spark, RESPONSE_SCHEMA, [response]))
    assert collect_rows(observations_df.select("element_no", "valor")) == [
        (1, 1.5),
        (3, 1.5),
    ]


def test_replay_batches_are_contiguous_and_complete(spark):
    batches = split_into_ranges(spark.range(90).selectExpr("id * id AS linha"), "linha")
    lines_by_batch = [
        sorted(line for (line,) in collect_rows(batch_df)) for batch_df in batches
    ]
    assert sum(lines_by_batch, []) == [n * n for n in range(90)]
    assert [len(lines) for lines in lines_by_batch] == pytest.approx(
        [30, 30, 30], abs=2
    )


@pytest.mark.parametrize(
    "bounds, ranges", [((5, 90), ("id", 5, 90, 4)), ((None, None), ())]
)
def test_jdbc_read_is_partitioned_by_key_range(bounds, ranges):
    session = Mock()
    session.read.jdbc.return_value.first.return_value = bounds
    read_database_table(session, "jdbc:made-up", "analytics.dim_cliente", connections=4)
    assert session.read.jdbc.call_args.args == (
        "jdbc:made-up",
        "analytics.dim_cliente",
        *ranges,
    )
