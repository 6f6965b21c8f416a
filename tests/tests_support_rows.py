"""Small raw extract rows built for tests."""

import datetime as dt

from deskpulse.functions.rules import RAW_TEXT_COLUMNS
from deskpulse.sources.tables import TICKET_EXPORT_SCHEMA


def raw_export_rows(spark, ids_and_batches):
    """One raw row per (ticket_id, batch_id); other fields are fixed made-up values."""
    rows = []
    for ticket_id, batch_id in ids_and_batches:
        day = dt.datetime.strptime(str(batch_id), "%Y%m%d")
        values = {c: "x" for c in RAW_TEXT_COLUMNS}
        values["ticket_id"] = ticket_id
        rows.append(tuple(values[c] for c in RAW_TEXT_COLUMNS) + (batch_id, day))
    return spark.createDataFrame(rows, TICKET_EXPORT_SCHEMA)
