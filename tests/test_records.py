"""Importing exported records with changing fields.  All records are made up."""

import datetime as dt

from riskloom.sources.records import import_records


def test_fields_of_all_exports_become_one_table(spark, tmp_path):
    lines = {"2024-01-31": ['{"ID": "a", "DAY": "2024-01-31", "N": 3.0, "it\'s": true}', '{"ID": "b", "DA'],
             "2024-02-29": ['{"id": "a", "day": "2024-02-29", "note": "2024-02-29 or so", "n": null}', "", "{}",
                            '{"id": 7, "n": 2, "list": [1, 2]}']}
    for day, rows in lines.items():
        (tmp_path / "in" / day).mkdir(parents=True)
        (tmp_path / "in" / day / "part.json").write_text("\n".join(rows))
    found = import_records(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert found.columns == ["day", "id", "it's", "list", "n", "note"]
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 29)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(jan, "a", True, None, 3.0, None), (feb, "a", None, None, None, "2024-02-29 or so"), (None,) * 6,
         (None, "7", None, "[1,2]", 2.0, None)], key=str)
    unread = spark.read.parquet(str(tmp_path / "out" / "unread")).collect()
    assert [(r.line, r.export_date) for r in unread] == [('{"ID": "b", "DA', jan)]
