"""Helpers for building small test tables. All names, tax IDs and malformed strings are synthetic."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bondmill.model import ENTITIES, Delivery, Entity, TableSchema, to_ddl
from bondmill.plans.bi.schema import get_bi_schema
from bondmill.sources.csv_text import FILE_SCHEMA
from bondmill.sources.rate_answers import RESPONSE_SCHEMA, NAMED_SERIES

SCHEMAS = {
    **{entity.table: entity.stored_layout for entity in ENTITIES},
    **{
        f"{prefix}_{entity.name}": entity.raw_layout
        for entity in ENTITIES
        for prefix in ("raw", "raw2")
    },
    **{f"cache_{series.name}": series.layout for series in NAMED_SERIES},
    "arquivos_csv": FILE_SCHEMA,
    "serie_respostas": RESPONSE_SCHEMA,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(14,2)": pa.decimal128(14, 2),
}

SENT_AT = datetime(2025, 3, 1, 12)


def _to_arrow_table(schema: TableSchema, rows: Sequence[dict]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    unknown_columns = {name for row in rows for name in row} - set(schema)
    assert not unknown_columns, unknown_columns
    return pa.Table.from_pylist(list(rows), arrow_schema)


def write_tables(output_dir: Path, **rows: Sequence[dict]) -> str:
    """Write every input table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_df(
    spark: SparkSession, schema: TableSchema, rows: Sequence[dict]
) -> DataFrame:
    """Create a DataFrame with the given schema, filling missing fields with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), to_ddl(schema))


def stored(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    return make_df(spark, entity.stored_layout, rows)


def records(spark: SparkSession, entity: Entity, *rows: dict) -> DataFrame:
    """Create a DataFrame of raw records. ``linha`` defaults to each row's 1-based position."""
    numbered_rows = [
        {"linha": line, "enviado_em": SENT_AT, **row}
        for line, row in enumerate(rows, start=1)
    ]
    return make_df(spark, entity.raw_layout, numbered_rows)


def make_delivery(spark: SparkSession, **rows: Sequence[dict]) -> Delivery:
    return {
        entity: records(spark, entity, *rows.get(entity.name, []))
        for entity in ENTITIES
    }


# Dates near month, year and window boundaries and the closing date.
_ANCHOR_DATES = [
    date(2021, 1, 3),
    date(2022, 12, 31),
    date(2023, 12, 31),
    date(2024, 2, 29),
    date(2024, 12, 31),
]
_DAY_OFFSETS = [0, 0, 0, 1, 3, 4, 29, 30, 90, 91, 365, 366]
_AMOUNTS = [
    "100",
    "100",
    "100",
    "100.01",
    "0.01",
    "0",
    "-50.5",
    "1234.56",
    "2500",
    "9999999999.99",
]
_OVERSIZED_AMOUNTS = ["10000000000", "-10000000000", "999999999999.99"]
_BAD_DATES = [
    "",
    " ",
    "2024-02-30",
    "2024-1-5",
    "05/01/2024",
    "2024-01-05 00:00:00",
    "0000-01-01",
    "ontem",
]
_TEXTS = {
    "nome": [
        "José Lima",
        "JOSE\u0301  lima",
        " josé\xa0lima\n",
        'A "B", C\\',
        "Um\r\nDois",
        "nan",
        "",
        "\t",
    ],
    "estado": ["SP", "SP", "sp", "RJ", "Mg", " SP\u2003", "SP/BR", "", "🍀🍀"],
    "faixa_etaria": ["18–25", "26–35", "26-35", "46–60", "60+", "nan", ""],
    "status": [
        "ATIVO",
        "ATIVO",
        "ativo",
        "ATIVO ",
        "RESGATADO",
        "RESGATADO",
        "\tResgatado",
        "Cancelado",
        "",
    ],
    "tipo_titulo": ["Mensal", "Mensal", "MENSAL", "Anual", "trimestral", " Anual", ""],
}
_CSV_FIELDS = [
    *[
        "1",
        "007",
        "-3",
        "+4",
        " 5\xa0",
        "12.345",
        "-0.005",
        "1.",
        "12,50",
        "1e3",
        "2147483648",
        "9" * 30,
    ],
    *[
        "9999999999.995",
        "2024-02-29",
        "2023-02-29",
        "",
        " ",
        'a "b"',
        "x\n\ny",
        "x\r\ny",
        '"',
        "٣",
    ],
]
_MALFORMED_ELEMENTS = [
    7,
    None,
    "text",
    [],
    {},
    {"data": "01/01/2024"},
    '{"data": "01/01/2024", "valor": "1"}',
]
_EDGE_CASE_BODIES = [
    *[
        None,
        "",
        "[]",
        "<html>",
        '{"data": "01/01/2024", "valor": "1"}',
        '[{"data": "01/01/2024", "val',
    ],
    *[
        '[{"data": "01/01/2024", "valor": "1"}] tail',
        "[{'data': '01/01/2024', 'valor': '1'}]",
    ],
    '[{"data": "01/01/2024", "valor": "1"}]]',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table by sampling boundary values.

    Keys come from small ranges to force duplicates, one hot key accounts for a third of the rows,
    and about one in twelve values is null in nullable columns.
    """
    rng = Random(seed)

    def random_date() -> date:
        return rng.choice(_ANCHOR_DATES) + timedelta(days=rng.choice(_DAY_OFFSETS))

    def random_skewed_key(max_key: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(-2, max_key)

    def random_value(entity: Entity, name: str, dtype: str) -> object:
        if rng.random() < 1 / 12:
            return None
        if name == entity.date:
            date_strings = [
                str(random_date()),
                str(random_date()),
                f"\xa0{random_date()}\n",
                rng.choice(_BAD_DATES),
            ]
            return random_date() if dtype == "date" else rng.choice(date_strings)
        if name == entity.amount:
            is_oversized = dtype == "decimal(14,2)" and rng.random() < 0.1
            return Decimal(rng.choice(_OVERSIZED_AMOUNTS if is_oversized else _AMOUNTS))
        if name == "idade":
            return rng.choice([-1, 17, 25, 26, 35, 36, 45, 46, 60, 61, 130])
        if name == "cpf_cnpj":
            digits = f"{rng.randrange(40):011d}"
            return rng.choice(
                [digits, f"{digits[:9]}-{digits[9:]}", "1" * 14, "123", "não tem"]
            )
        return (
            rng.choice(_TEXTS[name])
            if dtype == "string"
            else random_skewed_key(2 * sizes[entity.parent])
        )

    def random_row(entity: Entity, schema: TableSchema) -> dict:
        return {
            name: random_value(entity, name, dtype)
            for name, dtype in schema.items()
            if name != "id"
        }

    def random_raw_record(entity: Entity, line: int) -> dict:
        sent_at = SENT_AT + timedelta(
            hours=84 * rng.randrange(9), microseconds=rng.choice([0, 0, 1])
        )
        ids = [None, sizes[entity] + 1, 1, rng.randint(-2, 2 * sizes[entity])]
        (record_id,) = rng.choices(ids, weights=[1, 3, 3, 13])
        return {
            "linha": 3 * line,
            "id": record_id,
            **random_row(entity, entity.file_layout),
            "enviado_em": sent_at,
        }

    sizes = dict(zip(ENTITIES, (60, 300, 300, 300)))
    tables = {
        "arquivos_csv": _generate_branch_files(rng),
        "serie_respostas": _generate_responses(rng, random_date),
    }
    for entity, size in sizes.items():
        tables[entity.table] = [
            {"id": i, **random_row(entity, entity.stored_layout)}
            for i in range(-1, size)
        ]
        tables[f"raw_{entity.name}"] = [
            random_raw_record(entity, line) for line in rng.sample(range(400), 400)
        ]
    for series in NAMED_SERIES:
        rates = [12.0, 13.65, 10.00005, 0.0, -0.31, -100.0, 1000.0, 999.0]
        tables[f"cache_{series.name}"] = [
            {"data": random_date(), series.column: rng.choice(rates)} for _ in range(30)
        ]
    for entity in sizes:
        tables[f"raw2_{entity.name}"] = [
            random_raw_record(entity, line) for line in rng.sample(range(300), 300)
        ]
    return tables


def _generate_branch_files(rng: Random) -> list[dict]:
    files = []
    for file_id in range(120):
        entity = rng.choice(ENTITIES)
        column_names = [
            *entity.stored_layout,
            *get_bi_schema(entity),
            "id",
            "obs",
            "ID",
            " id",
            "",
            "a,b",
        ]
        header = rng.sample(column_names, rng.randint(1, 8))
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"]))
        field_counts = [
            len(header) + rng.choice([0, 0, 0, 0, 1, -1])
            for _ in range(rng.randrange(6))
        ]
        lines = [
            header,
            *(rng.choices(_CSV_FIELDS, k=field_count) for field_count in field_counts),
        ]
        lines.insert(rng.randrange(len(lines) + 1), [])
        writer.writerows(lines if file_id % 30 else [])
        content = rng.choice(["", "\ufeff"]) + buffer.getvalue()
        files.append(
            {
                "arquivo_id": file_id,
                "nome_arquivo": entity.file_name if file_id % 25 else "outro.csv",
                "conteudo": content.rstrip("\r\n") if file_id % 2 else content,
            }
        )
    return files


def _generate_responses(rng: Random, random_date) -> list[dict]:
    values = [
        "12.5",
        "13.00005",
        "-0.3",
        11,
        10.25,
        1e-7,
        "1000",
        "1e2",
        "1,5",
        " 1",
        "NaN",
        "",
        None,
        True,
    ]

    def random_element() -> object:
        date_string = rng.choice(
            [f"{random_date():%d/%m/%Y}"] * 8 + ["31/02/2024", "1/1/2024", "2024-01-01"]
        )
        well_formed = {"valor": rng.choice(values), "nota": "]", "data": date_string}
        return rng.choice(_MALFORMED_ELEMENTS) if rng.random() < 0.1 else well_formed

    responses = [
        {
            "resposta_id": i,
            "serie": rng.choice([12, 12, 433, 7]),
            "http_status": rng.choice([200, 200, 200, 200, 399, 400, 199, None]),
            "corpo": json.dumps(
                [random_element() for _ in range(12)], indent=rng.choice([None, 1])
            ),
        }
        for i in range(40)
    ]
    responses += [
        {"resposta_id": 100 + i, "serie": 12, "http_status": 200, "corpo": body}
        for i, body in enumerate(_EDGE_CASE_BODIES)
    ]
    return responses + rng.choices(responses, k=15)
