"""Export lines are parsed through each file's own header.

The lines below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from vitalwash.sources.history import parse_csv_lines

BOM = "﻿"


def _lines(spark, files):
    rows, line_id = [], 0
    for name, lines in files.items():
        for no, text in enumerate(lines, start=1):
            rows.append((line_id, name, no, text))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_headers_tokens_quotes_and_short_lines(spark):
    files = {
        "a.csv": [
            BOM + ",id,temperature,hour,date,calories,distance,bpm,steps,age,gender,bmi,resting_hr",
            '0,u1,-1.5,7.0,2029-03-01,80.5,NA,60.25,134.9,<30,"FEMALE, self-reported",<19,61\r',
            "1,u2,nan,8.0,2029-3-2,N/A,12.0,null,,30-39,MALE,24.0,\r",
            "2,u3,1.0,9.0",
            '3,u5,0.5,10.0,2029-03-01,1,2,3,4,<30,"said ""hi"", then left",<19',
            "",
        ],
        "b.csv": [
            ",date,id,hour,gender,age,bmi,steps,bpm,distance,calories,temperature,spo2,mood",
            "7,03/07/2029,u4,23.0,MALE,>=50,,3000000000,70,1.5,2.5,NaN,97,ok",
        ],
    }
    out = {r["line_no"] if r["file_name"] == "a.csv" else 100 + r["line_no"]: r
           for r in parse_csv_lines(_lines(spark, files)).collect()}
    assert sorted(out) == [2, 3, 4, 5, 102]
    assert out[5]["gender"] == 'said "hi", then left' and out[5]["bmi"] == "<19"
    a = out[2]
    assert (a["row_index"], a["id"], a["temperature"], a["hour"], a["date"]) == (0, "u1", -1.5, 7.0, dt.date(2029, 3, 1))
    assert (a["distance"], a["steps"], a["gender"], a["bmi"]) == (None, 134.9, "FEMALE, self-reported", "<19")
    b = out[3]
    assert (b["temperature"], b["calories"], b["bpm"], b["steps"], b["date"]) == (None, None, None, None, dt.date(2029, 3, 2))
    c = out[4]
    assert (c["row_index"], c["id"], c["hour"], c["calories"], c["bmi"]) == (2, "u3", 9.0, None, None)
    d = out[102]
    assert (d["row_index"], d["id"], d["date"], d["gender"], d["age"], d["bmi"]) == (7, "u4", None, "MALE", ">=50", None)
    assert (d["steps"], d["bpm"], d["distance"], d["calories"], d["temperature"]) == (3000000000.0, 70.0, 1.5, 2.5, None)


def test_fields_beyond_many_others_are_read(spark):
    names = [f"extra{i}" for i in range(40)] + ["id", "date", "hour"]
    values = ["x"] * 40 + ["u1", "2029-03-01", "7"]
    lines = spark.createDataFrame(
        [(1, "f", 1, ",".join(names)), (2, "f", 2, ",".join(values))],
        "line_id bigint, file_name string, line_no int, line string")
    row = parse_csv_lines(lines).first()
    assert (row.id, str(row.date), row.hour) == ("u1", "2029-03-01", 7.0)
