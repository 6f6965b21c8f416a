"""Raw CSV exports: awkward text, columns in any order, rejected values, and the way on into the warehouse."""

import csv

import pytest

from deskpulse.functions.rules import RAW_TEXT_COLUMNS
from deskpulse.plans import csv_intake, warehouse_loads

COLUMNS = [*RAW_TEXT_COLUMNS, "batch_id", "extracted_at"]


def write_export(path, rows, columns=COLUMNS, line_end="\n"):
    """A made-up export: every row has the given values and otherwise valid ones."""
    good = {c: "x" for c in COLUMNS} | {c: "2025-01-02 10:00" for c in csv_intake.TIME_COLUMNS}
    good |= {"agent_interactions": "2", "latitude": "1.5", "longitude": "-2", "survey_results": "Neutral", "batch_id": "20250106", "extracted_at": "2025-01-06 00:00:00"}
    with open(path, "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=line_end)
        writer.writerow([f"  {c} " for c in columns])
        writer.writerows([[(good | row)[c] for c in columns] for row in rows])


def test_rejected_values_are_set_aside_and_the_rest_is_loaded(spark, scratch):
    odd = 'T "1", \t\nsecond line \r\n é '
    write_export(f"{scratch}/a.csv", [{"ticket_id": odd}, {"ticket_id": "T-2", "created_time": " TBD\n"}, {"ticket_id": "T-3", "latitude": "N/A", "survey_results": "satisfied"}])
    write_export(f"{scratch}/b.csv", [{"ticket_id": "T-4", "batch_id": "20250113", "created_time": " TBD\n", "agent_interactions": "2.0"}, {"ticket_id": "T-5", "batch_id": "20250113"}],
                 columns=COLUMNS[::-1], line_end="\r\n")
    exports = [f"{scratch}/a.csv", f"{scratch}/b.csv"]
    want = {("created_time", " TBD\n", 2, 2), ("survey_results", "satisfied", 1, 1), ("agent_interactions", "2.0", 1, 1)}
    for _ in range(2):  # taking the same exports in again changes nothing
        assert {tuple(r) for r in csv_intake.take_in_exports(spark, exports, f"{scratch}/intake").collect()} == want
    staged = csv_intake.staged_rows(spark, f"{scratch}/intake")
    assert {r.ticket_id for r in staged.collect()} == {odd, "T-5"}
    faults = {r.ticket_id: r.faults for r in csv_intake.quarantined_rows(spark, f"{scratch}/intake").collect()}
    assert faults == {"T-2": ["created_time"], "T-3": ["survey_results"], "T-4": ["created_time", "agent_interactions"]}
    members = spark.createDataFrame([("topic", 1, "old")], "dimension string, member_id int, member_name string")
    loads = warehouse_loads.load_batches(spark, staged, members, f"{scratch}/warehouse")
    assert [x.label for x in loads] == ["20250106", "20250113"] and spark.read.parquet(f"{loads[-1].folder}/fact_ticket").count() == 2


def test_a_row_with_a_missing_field_is_set_aside(spark, scratch):
    write_export(f"{scratch}/a.csv", [{"ticket_id": "T-1"}])
    with open(f"{scratch}/a.csv", "a", encoding="utf-8") as out:
        out.write("T-2,Open\n")
    rejected = csv_intake.take_in_exports(spark, [f"{scratch}/a.csv"], f"{scratch}/intake").collect()
    assert [r.column_name for r in rejected] == [csv_intake.MALFORMED]
    assert [r.ticket_id for r in csv_intake.staged_rows(spark, f"{scratch}/intake").collect()] == ["T-1"]


def test_a_missing_export_or_time_column_stops_the_intake(spark, scratch):
    write_export(f"{scratch}/a.csv", [{}])
    write_export(f"{scratch}/b.csv", [{}], columns=[c for c in COLUMNS if c != "close_time"])
    with pytest.raises(csv_intake.MissingExport):
        csv_intake.take_in_exports(spark, [f"{scratch}/a.csv", f"{scratch}/none.csv"], f"{scratch}/intake")
    with pytest.raises(csv_intake.MissingColumns, match="close_time"):
        csv_intake.take_in_exports(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"], f"{scratch}/intake")
    assert not csv_intake.path_exists(spark, f"{scratch}/intake")
