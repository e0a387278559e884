"""Track which export a maintained table was initially loaded from."""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from cubeloom.sources.scratch import create_local_dataframe
from cubeloom.sources.tables import StoredTable

_SCHEMA = "signature string"


def load_once(
    export: DataFrame, folder: str, load: Callable[[], None], reload: bool
) -> None:
    """Call ``load`` unless the tables in ``folder`` were already loaded from this export.

    Reloading discards the updates merged so far, so a different export raises a ``ValueError``
    unless ``reload`` is set. The load marker is written last, so an interrupted load is rerun.
    """
    load_marker = StoredTable(export.sparkSession, f"{folder}/loaded_export", _SCHEMA)
    signature = _export_checksum(export)
    if load_marker.exists():
        if load_marker.read().first().signature == signature:
            return
        if not reload:
            raise ValueError(
                f"{folder} started from another export; use reload or a new target"
            )
    load()
    load_marker.replace(
        create_local_dataframe(export.sparkSession, [(signature,)], _SCHEMA)
    )


def _export_checksum(export: DataFrame) -> str:
    """Checksum the export's file names, sizes and modification times, falling back to its rows."""
    metadata_columns = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    try:
        checksum_input = export.select(*metadata_columns).distinct()
    except AnalysisException:
        checksum_input = export
    return checksum_input.selectExpr(
        "string(sum(cast(xxhash64(*) AS decimal(20, 0))))"
    ).first()[0]
