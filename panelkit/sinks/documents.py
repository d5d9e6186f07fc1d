"""Document sinks. Publishing upserts documents by id and never deletes any."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelkit.functions.dates import format_iso_date
from panelkit.functions.ids import DEFAULT_ID_BITS
from panelkit.operators.documents import (
    validate_unique_ids,
    find_documents_to_upsert,
    document_schema,
)
from panelkit.storage.tables import KeyedTable

INDEX_PREFIX = "index:"


class DocumentTable:
    """A Parquet-backed document store for running without a search cluster."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        options: Mapping[str, str] | None = None,
        id_bits: int = DEFAULT_ID_BITS,
    ):
        # Each id has one date. The date is in the key so readers can tell what a run left unchanged.
        key_columns = ["id", "recordDate"]
        self._table = KeyedTable(
            spark, path, document_schema(id_bits), key_columns, options=options
        )
        self._facts = {"id_bits": id_bits}
        stored_id_bits = self._table.latest().facts.get("id_bits", id_bits)
        if stored_id_bits != id_bits:
            raise ValueError(
                f"the documents in {path} have ids of {stored_id_bits} bits, not {id_bits}"
            )

    def publish(self, documents: DataFrame) -> None:
        """Upsert documents atomically. Ids are also validated against the stored documents.

        A daily run reproduces nearly the full history, so only new or changed documents are written.
        """
        self._table.upsert(
            find_documents_to_upsert(documents, self.read()), facts=self._facts
        )

    def read(self) -> DataFrame:
        """Return the current version of every document."""
        return self._table.read()


class SearchIndex:
    """A live Elasticsearch index. Requires the Elasticsearch Spark connector on the classpath."""

    FORMAT = "org.elasticsearch.spark.sql"
    DEFAULT_OPTIONS = {"es.nodes": "localhost", "es.mapping.id": "id"}

    def __init__(self, index: str, options: Mapping[str, str] | None = None):
        self.index = index
        self.options = {**self.DEFAULT_OPTIONS, **(options or {})}

    def publish(self, documents: DataFrame) -> None:
        """Index documents directly from the executors. Task retries overwrite the same ids."""
        validate_unique_ids(documents)
        # The connector serializes dates as numbers, which a new index would not map as dates.
        documents = documents.withColumn(
            "recordDate", format_iso_date(documents["recordDate"])
        )
        documents.write.format(self.FORMAT).options(**self.options).mode("append").save(
            self.index
        )


def document_target(
    spark: SparkSession, target: str, options: Mapping[str, str] | None, id_bits: int
) -> DocumentTable | SearchIndex:
    """Return a `SearchIndex` for ``index:NAME``, otherwise a `DocumentTable` at the given path."""
    if target.startswith(INDEX_PREFIX):
        return SearchIndex(target.removeprefix(INDEX_PREFIX), options)
    return DocumentTable(spark, target, options, id_bits)
