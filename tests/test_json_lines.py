"""Strict reading of lines against Python's parser, on made-up damaged lines."""

import json

from feedmerge.plans.raw_lines import load_raw_lines
from feedmerge.sources.json_lines import split_lines
from feedmerge.sources.stages import StageStore
from feedmerge.sources.tables import read_raw_lines

LINES = [
    '{"ID": "1", "Attribute Names": "City", "Attribute Values": "Zug"}', ' \t{"ID": 12.50, "MakeText": null}\r', '{}', '{"ID": {"a": [1, 2]}, "x": {"y": []}}',
    '{"ID": "\\u00fc\\n", "ID": "2"}', "{'ID': '1'}", '{"ID": "1"}{"ID": "2"}', '{"ID": "1"} x', '{"ID": "1"}, {"ID": "2"}', '{"ID": "1"}]', '{"ID": "1"}}',
    '{"ID": "1"}] [{"ID": "2"}', '{"ID": "1"}} {"a": {"ID": "2"}', '{"ID": "1"', '"ID": "1"}', '{"ID" "1"}', '{ID: "1"}', '{"ID": 01}', '{"ID": NaN}', '{"ID": .5}',
    '{"ID": "1",}', '["ID"]', '[{"ID": "1"}]', '"text"', '5', 'null', 'true', '', '   ', '\t\r\n', '{"ID": "a\tb"}', '{"ID": "\\x"}', '// c\n{"ID": "1"}', ' {"ID": "1"}',
    '{"ID": -Infinity}', '{"ID": "1"} // c', '{"ID": true}', '{"id": "1"}', '{"a": null}', '{"line": 1}', '{"ID": "1"}\\', '{"ID": 1e5}',
]


def parsed(line):
    def refuse(name):
        raise ValueError(name)

    value = json.loads(line.strip(" \t\r\n") if line.isascii() else line, parse_constant=refuse)
    if not isinstance(value, dict):
        raise ValueError("not an object")
    return value


def test_lines_are_sound_malformed_or_blank(spark):
    sound, malformed = [], []
    for number, line in enumerate(LINES):
        if line.strip(" \t\r\n"):
            try:
                parsed(line)
                sound.append(number)
            except ValueError:
                malformed.append((number, line))
    rows, bad = split_lines(spark.createDataFrame(list(enumerate(LINES)), "line_no long, line string"))
    assert sorted(map(tuple, bad.collect())) == malformed
    found = {r.line_no: r for r in rows.collect()}
    assert sorted(found) == sound
    assert (found[0].listing_id, found[0].attribute_name, found[0].attribute_value, found[0].make_text) == ("1", "City", "Zug", None)
    assert (found[1].listing_id, found[1].make_text) == ("12.50", None)
    assert found[4].listing_id == "2" and found[LINES.index('{"ID": 1e5}')].listing_id == "1e5"


def test_long_lines_and_numbers_in_strings(spark):
    value = 'a: 5, "b": -1.50 \\' * 50_000
    line = json.dumps({"Attribute Values": value, "ID": 7, "x": [1.0]})
    rows, bad = split_lines(spark.createDataFrame([(1, line)], "line_no long, line string"))
    row = rows.first()
    assert (row.attribute_value, row.listing_id, bad.count()) == (value, "7", 0)


def test_no_line_is_lost(spark, tables, odd_tables, tmp_path):
    for number, folder in enumerate((tables, odd_tables)):
        lines = read_raw_lines(spark, folder)
        rows, malformed = load_raw_lines(lines, StageStore(spark, str(tmp_path / str(number))))
        blank = sum(not r.line.strip(" \t\r\n") for r in lines.collect())
        assert rows.count() + malformed.count() + blank == lines.count() and malformed.count() > 0
        assert {"listing_id", "file_name", "line_no", "sent_at", "received_at"} < set(rows.columns)
