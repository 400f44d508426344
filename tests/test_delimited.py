import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.schemas import COMPANIES, MUNICIPALITIES
from leadmill.sources.delimited import malformed_lines, parse_lines, scan_dataset
from tests.support import (
    format_line,
    to_multiset,
    create_df,
    setting,
    split_line,
    values,
)


def create_lines_df(spark, lines):
    rows = [("a.MUNICCSV", line) for line in lines]
    return create_df(spark, "file_name string, line_text string", rows)


def test_every_short_line_is_parsed_or_rejected_with_reason(spark):
    lines = [
        "".join(chars)
        for size in range(9)
        for chars in itertools.product('";a', repeat=size)
    ]
    fields_by_line = {line: split_line(line) for line in lines}

    def get_expected_error(line):
        if not line or fields_by_line[line] is None:
            return "quoting" if line else "blank", None
        return "too_few" if len(fields_by_line[line]) < 2 else "too_many", len(
            fields_by_line[line]
        )

    valid_lines = {line for line in lines if len(fields_by_line[line] or []) == 2}
    parsed_df = parse_lines(
        create_lines_df(spark, lines), MUNICIPALITIES, keep=["line_text"]
    )
    assert to_multiset(parsed_df) == to_multiset(
        (line, *fields_by_line[line]) for line in valid_lines
    )
    rejected_df = malformed_lines(create_lines_df(spark, lines)).drop("file_name")
    assert to_multiset(rejected_df) == to_multiset(
        (line, *get_expected_error(line)) for line in lines if line not in valid_lines
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.text(' ";\\\r\x00#aÃ\U0001f600')] * 7), min_size=20))
def test_format_and_parse_round_trip(spark, records):
    lines = [
        format_line(COMPANIES, dict(zip(COMPANIES.fields, record)))
        for record in records
    ]
    expected = [[value or None for value in record] for record in records]
    assert to_multiset(
        parse_lines(create_lines_df(spark, lines), COMPANIES)
    ) == to_multiset(expected)


def test_very_long_field_is_not_truncated(spark):
    name = '";' * 200_000
    line = format_line(MUNICIPALITIES, {"codigo": "1", "nome": name})
    assert values(
        parse_lines(create_lines_df(spark, [line]), MUNICIPALITIES), "nome"
    ) == [name]


def test_scan_reads_all_dataset_shards_and_keeps_duplicates(spark, tmp_path):
    (tmp_path / "a.MUNICCSV").write_bytes(
        '"1";"SÃO"\r\n"2";"ends\\"\r\n3; pad '.encode("latin-1")
    )
    (tmp_path / "b.MUNICCSV").write_bytes('"1";"SÃO"\n"4";"a\rb"\n'.encode("latin-1"))
    (tmp_path / "c.CNAECSV").write_text('"9";"other dataset"\n')
    assert to_multiset(
        scan_dataset(spark, str(tmp_path), MUNICIPALITIES)
    ) == to_multiset(
        [("1", "SÃO"), ("1", "SÃO"), ("2", "ends\\"), ("3", " pad "), ("4", "a\rb")]
    )


def test_malformed_lines_are_skipped_regardless_of_column_pruning(spark, tmp_path):
    # Every line except the first is intentionally malformed.
    (tmp_path / "a.MUNICCSV").write_text('1;ok\n2\n3;x;y\n4;x;\n5;"open\n\n6;b"are\n')
    records_df = scan_dataset(spark, str(tmp_path), MUNICIPALITIES)
    assert records_df.count() == 1
    assert values(records_df.select("codigo"), "codigo") == ["1"]


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "a.MUNICCSV").write_text(
        "".join(f'"{n}";"Ç"\r\n' for n in range(5000)), "utf-8"
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "4099"):
        records_df = scan_dataset(
            spark, str(tmp_path), MUNICIPALITIES, encoding="UTF-8"
        )
        assert records_df.rdd.getNumPartitions() > 10
        assert to_multiset(records_df) == to_multiset(
            (str(n), "Ç") for n in range(5000)
        )


def test_scan_raises_when_dataset_has_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_dataset(spark, str(tmp_path), MUNICIPALITIES)
