"""Write collections as UTF-8 JSON Lines: one document per line."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, xxhash64

from chartfold.functions.json_text import LOSSLESS_OPTIONS, to_extended_json, to_json
from chartfold.operators.keys import union_all
from chartfold.sinks.store import Update


class LossyExportError(RuntimeError):
    """The exported files do not parse back into the documents that were written."""


def stage_json_lines(update: Update, name: str, documents: DataFrame) -> None:
    """Write lossless JSON and verify the round trip by reading it with the documents' schema.

    Each side is aggregated to a count and a checksum in a single pass, so the comparison needs no
    shuffle and the documents are computed once.
    """
    write_metrics = Observation()
    lines = _to_hashed_json_lines(documents).observe(
        write_metrics, *_integrity_metrics()
    )
    update.replace(name, lines.select("value"), "text")
    reader = update.spark.read.schema(documents.schema).options(
        **LOSSLESS_OPTIONS, mode="FAILFAST"
    )
    read_metrics = (
        _to_hashed_json_lines(reader.json(update.folder(name)))
        .agg(*_integrity_metrics())
        .first()
        .asDict()
    )
    if read_metrics != write_metrics.get:
        raise LossyExportError(
            f"{name}: wrote {write_metrics.get} but read back {read_metrics}"
        )


def stage_extended_json(update: Update, name: str, *documents: DataFrame) -> None:
    """Write Extended JSON so that a document database's import tool loads timestamps as dates."""
    lines = union_all(
        df.select(to_extended_json(struct(*df.columns), df.schema).alias("value"))
        for df in documents
    )
    update.replace(name, lines, "text")


def _to_hashed_json_lines(documents: DataFrame) -> DataFrame:
    # Hash both forms: hashing typed values skips nulls, and JSON alone would hide encoding losses.
    lines = documents.select("*", to_json(struct("*")).alias("_line"))
    return lines.select(
        col("_line").alias("value"), xxhash64(*lines.columns).alias("hash")
    )


def _integrity_metrics() -> list[Column]:
    checksum = F.sum(col("hash").cast("decimal(38, 0)"))
    return [count("*").alias("documents"), checksum.alias("checksum")]
