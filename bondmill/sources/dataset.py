"""A folder of Parquet tables used as input by the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bondmill.model import (
    CONTRACTS,
    CUSTOMERS,
    ENTITIES,
    PRIZES,
    REDEMPTIONS,
    Delivery,
    Entity,
    TableSchema,
    to_ddl,
)
from bondmill.sources.csv_text import FILE_SCHEMA
from bondmill.sources.rate_answers import RESPONSE_SCHEMA, Series


@dataclass(frozen=True)
class Dataset:
    """Reader for stored tables, deliveries and rate inputs, each at ``<folder>/<name>.parquet``.

    A table may be one file or a folder of files.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: TableSchema) -> DataFrame:
        return self.spark.read.schema(to_ddl(schema)).parquet(self.path(name))

    def stored(self, entity: Entity) -> DataFrame:
        return self._read(entity.table, entity.stored_layout)

    def stored_tables(
        self, entities: Sequence[Entity] = ENTITIES
    ) -> dict[Entity, DataFrame]:
        return {entity: self.stored(entity) for entity in entities}

    def raw(self, entity: Entity, delivery_number: int = 1) -> DataFrame:
        """Read an entity's raw records: ``raw_<entity>`` for the first delivery, then ``raw2_<entity>``, etc."""
        return self._read(
            f"raw{delivery_number if delivery_number > 1 else ''}_{entity.name}",
            entity.raw_layout,
        )

    def delivery(
        self, entities: Sequence[Entity] = ENTITIES, number: int = 1
    ) -> Delivery:
        return {entity: self.raw(entity, number) for entity in entities}

    def rate_snapshot(self, series: Series) -> DataFrame:
        return self._read(f"cache_{series.name}", series.layout)

    @property
    def customers(self) -> DataFrame:
        return self.stored(CUSTOMERS)

    @property
    def contracts(self) -> DataFrame:
        return self.stored(CONTRACTS)

    @property
    def prizes(self) -> DataFrame:
        return self.stored(PRIZES)

    @property
    def redemptions(self) -> DataFrame:
        return self.stored(REDEMPTIONS)

    @property
    def branch_files(self) -> DataFrame:
        return self._read("arquivos_csv", FILE_SCHEMA)

    @property
    def rate_answers(self) -> DataFrame:
        return self._read("serie_respostas", RESPONSE_SCHEMA)
