"""The record of downloads that could not be used."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, sort_array

from claimdesk.sinks.warehouse import Table

log = logging.getLogger(__name__)

_MAX_LOGGED_IDS = 100


def report_rejected_files(files: DataFrame, id_column: str, table: Table) -> DataFrame:
    """Store every refused file in a table, and return the stored rows.

    The log names up to a hundred of them, which are noted during the write so that they cost no job of their own.
    """
    seen = Observation()
    some_ids = call_function("approx_top_k", col(id_column), lit(_MAX_LOGGED_IDS))[
        "item"
    ]
    table.write(
        files.observe(
            seen, F.count("*").alias("count"), sort_array(some_ids).alias("ids")
        )
    )
    if count := seen.get["count"]:
        listed = ", ".join(map(str, seen.get["ids"]))
        log.warning(
            "refused %d file(s), such as %s %s; all are listed in %s",
            count,
            id_column,
            listed,
            table.folder,
        )
    return table.read()
