"""Headered CSV feeds: columns found by name, file order as position, no-time feeds."""

import csv
import tempfile

import pytest

from cardlens.schema import COMPONENTS
from cardlens.sources import feed


def _write_csv(path, with_time=True):
    header = (["Time"] if with_time else []) + ["Amount", "Class"] + [c.upper() for c in COMPONENTS] + ["Extra"]
    # Made-up feed rows, including unreadable amount text.
    rows = [
        (["5"] if with_time else []) + ["12.50", "0"] + ["0.1"] * 28 + ["x"],
        (["3"] if with_time else []) + [" n/a ", "1.0"] + ["0.2"] * 28 + ["y"],
        (["9"] if with_time else []) + ["7", ""] + ["0.3"] * 28 + ["z"],
    ]
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


@pytest.mark.parametrize("with_time", [True, False])
def test_canonical_columns_from_csv(spark, with_time):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write_csv(f"{folder}/feed.csv", with_time)
    raw = feed.read_csv_feed(spark, f"{folder}/feed.csv")
    out = feed.canonical_columns(raw, order=["_file_order"]).orderBy("source_row_id").collect()
    assert [r["source_row_id"] for r in out] == [0, 1, 2]
    assert out[0].asDict().keys() == {"source_row_id", "time_seconds", "amount", "class", *COMPONENTS}
    want_time = [5.0, 3.0, 9.0] if with_time else [0.0, 1.0, 2.0]
    assert [r["time_seconds"] for r in out] == want_time
    assert [r["amount"] for r in out] == ["12.50", " n/a ", "7"]


def test_missing_component_is_an_error(spark):
    df = spark.createDataFrame([(1.0, "1", "0")], "time double, amount string, class string")
    with pytest.raises(ValueError):
        feed.canonical_columns(df, order=["time"])


def _deliver(folder, name, header, rows):
    with open(f"{folder}/{name}", "w", newline="") as fh:
        csv.writer(fh, lineterminator="\n").writerows([header, *rows])


def test_each_file_is_read_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up deliveries: columns in other orders and cases, a field with a comma, quotes and a line break.
    record = {"txn_id": "1", "card_id": "", "time": "5.0", "amount": '1,5 "or"\nso', "class": "0", "source_name": "a", "source_file": "x, y", "received_at": "2026-03-02 01:02:03.000004"}
    record |= {c: str(i / 8) for i, c in enumerate(COMPONENTS)}
    names = list(record)
    for number, order in enumerate([names, names[::-1], sorted(names)]):
        _deliver(folder, f"part [{number}] %.csv", [c.upper() if number else c for c in order], [[record[c] for c in order]] * (number + 1))
    _deliver(folder, "header only.csv", names, [])
    rows = feed.delivered_transactions(spark, folder).collect()
    assert len(rows) == 6 and len(set(rows)) == 1
    assert (rows[0].amount, rows[0].card_id, rows[0].time, rows[0].v9, rows[0].source_file) == (record["amount"], None, 5.0, 1.0, "x, y")
    assert rows[0].received_at.microsecond == 4


def test_file_without_a_required_column_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver(folder, "whole.csv", ["amount", "class", *COMPONENTS], [["1"] * 30])
    _deliver(folder, "short.csv", ["amount", *COMPONENTS], [["1"] * 29])
    with pytest.raises(ValueError, match="class"):
        feed.read_csv_feed(spark, folder)
