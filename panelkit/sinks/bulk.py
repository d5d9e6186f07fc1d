"""Read and write bulk request files: newline-delimited JSON to load into a search index later."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelkit.functions.ids import DEFAULT_ID_BITS
from panelkit.operators.documents import validate_unique_ids, document_schema
from panelkit.sinks.folders import overwrite_writer

DEFAULT_INDEX = "deltas"
DOCUMENTS_PER_FILE = 20_000

_ACTION_SCHEMA = "index struct<_index: string, _id: string>"


def write_bulk_files(
    documents: DataFrame,
    output_dir: str,
    index: str = DEFAULT_INDEX,
    documents_per_file: int = DOCUMENTS_PER_FILE,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite ``output_dir`` with one file per bulk request, about 5 MB each by default.

    An action and its document are written as one record, so they are never split across files.
    """
    validate_unique_ids(documents)
    action_metadata = F.struct(
        F.lit(index).alias("_index"), F.col("id").cast("string").alias("_id")
    )
    action = F.to_json(F.struct(action_metadata.alias("index")))
    records = documents.select(
        F.concat_ws("\n", action, F.to_json(F.struct(*documents.columns)))
    )
    write_options = {
        "maxRecordsPerFile": documents_per_file,
        "lineSep": "\n",
        **(options or {}),
    }
    overwrite_writer(records, output_dir).options(**write_options).text(output_dir)


def read_bulk_files(
    spark: SparkSession, path: str, id_bits: int = DEFAULT_ID_BITS
) -> DataFrame:
    """Read documents from bulk files, with ``indexName`` as the first column.

    The query fails if an action's id does not match the id of the document on the next line.
    """
    # Files are small by construction, so parse each one whole and pair up the lines within it.
    joined_lines = F.replace(F.rtrim("value", F.lit("\n")), F.lit("\n"), F.lit(","))
    json_array = F.concat(F.lit("["), joined_lines, F.lit("]"))
    line_schema = StructType.fromDDL(f"{_ACTION_SCHEMA}, {document_schema(id_bits)}")
    parsed_lines = F.from_json(json_array, ArrayType(line_schema), {"mode": "FAILFAST"})
    files = spark.read.text(path, wholetext=True).select(parsed_lines.alias("lines"))

    numbered_lines = files.select(
        "lines", F.posexplode_outer("lines").alias("number", "action")
    )
    records = numbered_lines.filter(F.col("number").bitwiseAND(1) == 0).select(
        "action.index.*",
        F.get("lines", F.col("number") + 1).dropFields("index").alias("document"),
    )
    ids_match = F.col("_id") == F.col("document.id").cast("string")
    error_message = F.format_string(
        "action %s is followed by document %s", "_id", "document.id"
    )
    validated_records = records.filter(F.assert_true(ids_match, error_message).isNull())
    return validated_records.select(F.col("_index").alias("indexName"), "document.*")
