"""Deliveries of corrections; all samples here are made up for the tests."""

import csv
import datetime as dt
import random
import uuid

import pytest

from plaguecast.sources import corrections
from plaguecast.sources.corrections import (apply_corrections, corrected_samples, read_delivery, rejected_rows,
                                            replaced_samples)

_SCHEMA = ("record_id string, source_file string, source_sheet string, source_row int, lote_candidato_repeticiones string, "
           "dedupe_fingerprint string, observation_key string, cleaning_version string, ingested_at_utc timestamp, "
           "qa_flag_count int, qa_status string, flag_checked boolean, ninfas_tallo double, remark string")
_COLUMNS = [part.split()[0] for part in _SCHEMA.split(", ")]


def _id(number):
    return str(uuid.UUID(int=0xABCDEF << 100 | number))


def _row(number, row, day, ninfas, *, record_id=None, remark="", **other):
    values = dict.fromkeys(_COLUMNS, "x") | {
        "record_id": record_id or _id(number), "source_file": "f", "source_sheet": "s", "source_row": str(row),
        "ingested_at_utc": f"2024-01-{day:02d}T00:00:00Z", "qa_flag_count": "0", "flag_checked": "",
        "ninfas_tallo": "" if ninfas is None else str(ninfas), "remark": remark}
    return values | other


def _loaded(spark, rows):
    def value(name, text):
        if name in ("source_row", "qa_flag_count"):
            return int(text)
        if name == "ingested_at_utc":
            return dt.datetime.fromisoformat(text)
        if name == "ninfas_tallo":
            return float(text) if text else None
        return False if name == "flag_checked" else text

    return spark.createDataFrame([tuple(value(n, r[n]) for n in _COLUMNS) for r in rows], _SCHEMA)


def _write(path, rows, columns=None):
    path.parent.mkdir(exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns or _COLUMNS, lineterminator="\n", quoting=csv.QUOTE_ALL, restval="?")
        writer.writeheader()
        writer.writerows(rows)


def _changes(frame):
    return {r.record_id: tuple(r[1:]) for r in frame.collect()}


def test_text_arrives_unchanged_from_files_with_other_column_orders(spark, tmp_path):
    texts = ['a,b', 'say "so"', "back\\slash", 'end\\', "two\nlines", "dos\r\nlines", " blanks ", '\\"', "ñ", "007", "1.50"]
    _write(tmp_path / "d" / "one.csv", [{"k": str(i), "text": t} for i, t in enumerate(texts[:6])], ["k", "text"])
    _write(tmp_path / "d" / "two.csv", [{"k": str(i + 6), "text": t} for i, t in enumerate(texts[6:])], ["text", "more", "k"])
    found = read_delivery(spark, str(tmp_path / "d"), ["k", "text"]).collect()
    assert {int(r.k): r.text for r in found} == dict(enumerate(texts))
    with pytest.raises(ValueError, match="other"):
        read_delivery(spark, str(tmp_path / "d"), ["k", "other"])


def test_each_rule(spark, tmp_path):
    loaded = _loaded(spark, [_row(1, 1, 5, 0.1), _row(2, 2, 5, 0.2), _row(3, 3, 5, None), _row(4, 4, 5, 0.4)])
    delivered = [
        _row(1, 1, 6, 9.0), _row(1, 1, 7, 1.1, record_id=f" {_id(1).upper()} "),  # the later version counts
        _row(2, 2, 5, 2.2),                                                       # not newer
        _row(3, 30, 6, 3.3), _row(5, 50, 1, None),                                # replaced at a new source row; added
        _row(6, 4, 9, 6.6), _row(7, 70, 9, 7.7), _row(8, 70, 9, 8.8),             # source rows of other records
        _row(9, 90, 9, "many"), _row(10, 91, 9, 1.0, qa_status="")]               # bad and missing values
    _write(tmp_path / "d" / "a.csv", delivered)
    table, delivery = str(tmp_path / "table"), str(tmp_path / "d")
    expected = {_id(1): ("replaced", 0.1, 1.1), _id(3): ("replaced", None, 3.3), _id(5): ("added", None, None)}
    assert _changes(apply_corrections(spark, delivery, loaded, table)) == expected
    merged = corrected_samples(spark, table)
    assert merged.schema.simpleString() == loaded.schema.simpleString()
    assert {r.record_id.lower(): r.ninfas_tallo for r in merged.collect()} == {
        _id(1): 1.1, _id(2): 0.2, _id(3): 3.3, _id(4): 0.4, _id(5): None}
    assert merged.where("flag_checked IS NULL").isEmpty()
    rejected = {r.record_id: {(p.column, p.problem) for p in r.problems} for r in rejected_rows(spark, table).collect()}
    taken = {(None, "duplicate_source_row")}
    assert rejected == {_id(6): taken, _id(7): taken, _id(8): taken, _id(9): {("ninfas_tallo", "bad_value")},
                        _id(10): {("qa_status", "missing_required")}}
    # The same delivery again changes nothing and reports the same; the next one builds on it.
    assert _changes(apply_corrections(spark, delivery, loaded, table)) == expected
    assert replaced_samples(spark, table).count() == 2 and rejected_rows(spark, table).count() == 5
    _write(tmp_path / "e" / "a.csv", [_row(5, 50, 2, 5.5), _row(1, 1, 6, 0.0)])
    assert _changes(apply_corrections(spark, str(tmp_path / "e"), loaded, table)) == {_id(5): ("replaced", None, 5.5)}
    assert replaced_samples(spark, table).count() == 3 and corrected_samples(spark, table).count() == 5


def test_a_stop_before_the_end_leaves_nothing_applied(spark, tmp_path, monkeypatch):
    loaded = _loaded(spark, [_row(1, 1, 5, 0.1)])
    _write(tmp_path / "d" / "a.csv", [_row(1, 1, 6, 1.0), _row(2, 2, 6, "?")])
    arguments = spark, str(tmp_path / "d"), loaded, str(tmp_path / "table")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as broken:
        broken.setattr(corrections, "rename_path", stop)
        with pytest.raises(KeyboardInterrupt):
            apply_corrections(*arguments)
    assert _changes(apply_corrections(*arguments)) == {_id(1): ("replaced", 0.1, 1.0)}
    assert replaced_samples(spark, arguments[3]).count() == 1 and rejected_rows(spark, arguments[3]).count() == 1


def test_random_deliveries_against_a_loop(spark, tmp_path):
    draw = random.Random(7)
    before = [_row(k, k, draw.randint(1, 9), draw.random()) for k in range(60)]
    rows = [_row(k := draw.randrange(120), k if draw.random() < 0.8 else draw.randrange(120), draw.randint(1, 9),
                 draw.choice([None, 0.5, 1.5])) for _ in range(300)]
    best = {}
    for row in rows:
        rank = (row["ingested_at_utc"], int(row["source_row"]), float(row["ninfas_tallo"] or -1))
        best[row["record_id"]] = max(best.get(row["record_id"], rank), rank)
    owners = {}
    for record, place in [(r["record_id"], int(r["source_row"])) for r in before] + [(i, b[1]) for i, b in best.items()]:
        owners.setdefault(place, set()).add(record)
    old, expected = {r["record_id"]: r for r in before}, {}
    for record, (day, place, ninfas) in best.items():
        after = None if ninfas < 0 else ninfas
        if len(owners[place]) > 1:
            continue
        if record not in old:
            expected[record] = "added", None, after
        elif day > old[record]["ingested_at_utc"]:
            expected[record] = "replaced", float(old[record]["ninfas_tallo"]), after
    assert {change for change, *_ in expected.values()} == {"added", "replaced"}
    for name, order in (("one", rows), ("two", rows[::-1])):
        _write(tmp_path / name / "a.csv", order[:100])
        _write(tmp_path / name / "b.csv", order[100:], _COLUMNS[::-1])
        table = str(tmp_path / f"table-{name}")
        assert _changes(apply_corrections(spark, str(tmp_path / name), _loaded(spark, before), table)) == expected
        merged = corrected_samples(spark, table)
        assert merged.count() == merged.select("source_row").distinct().count() == merged.select("record_id").distinct().count()
