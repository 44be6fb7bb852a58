import gzip
import json
from dataclasses import replace

import pytest

from tests.odd_data import tables
from tests.support import assert_rows_equal, collect_rows
from tests.workbook_writer import build_rows_xml, build_workbook
from tillroll.operators.conform import own_name
from tillroll.plans.bronze import get_data_columns, load_source
from tillroll.sources import json_split
from tillroll.sources.archive import land_archive
from tillroll.sources.csv_files import read_csv
from tillroll.sources.json_files import decode_json, read_json
from tillroll.sources.reader import read_source
from tillroll.sources.records import filter_records
from tillroll.sources.spec import Source, Target, load_sources
from tillroll.sources.workbooks import decode_workbooks

COLUMNS = {"Item ID": "string", "Price": "double"}


def create_source(folder, format, files, **kwargs):
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return Source(
        "items", format, str(folder), COLUMNS, Target("items", "bronze/items"), **kwargs
    )


def collect_data_rows(table):
    return collect_rows(table.read().select(*get_data_columns(table.read())))


def test_config_resolves_relative_paths_and_drops_null_options(spark, tmp_path):
    entry = {
        "format": "csv",
        "path": "in",
        "columns": COLUMNS,
        "options": {"sep": ";", "quote": None},
    }
    config = tmp_path / "sources.json"
    config.write_text(
        json.dumps(
            {
                "items": {**entry, "target": {"table": "t", "path": "p"}},
                "untargeted": entry,
            }
        )
    )
    (source,) = load_sources(spark, ["items"], str(config))
    assert (source.path, source.options) == (f"file:{tmp_path}/in", {"sep": ";"})
    with pytest.raises(ValueError, match="Unknown sources"):
        load_sources(spark, ["Items"], str(config))
    with pytest.raises(ValueError, match="incomplete"):
        load_sources(spark, ["untargeted"], str(config))
    with pytest.raises(FileNotFoundError):
        load_sources(spark, ["items"], str(tmp_path / "absent.json"))


def test_csv_options_set_separator_and_quote(warehouse, tmp_path):
    source = create_source(
        tmp_path,
        "csv",
        {"a.csv": "Price|Item ID\n1|'a|''b'''\n"},
        options={"sep": "|", "quote": "'"},
    )
    assert collect_data_rows(load_source(warehouse, source)) == [("a|'b'", 1.0)]
    with pytest.raises(ValueError, match="uniform"):
        load_source(warehouse, replace(source, options={"comment": "#"}))


def test_split_csv_read_matches_whole_file_read(spark, tmp_path, settings):
    lines = "".join(f'"é, {n}",{n}\r\n' + "\n" * (n % 3) for n in range(3000))
    large_files = {
        "1.csv": f"\ufeffItem ID,Price\r\n{lines}",
        "2.csv": f"Price,Note\n{lines}",
    }
    create_source(tmp_path, "csv", {**large_files, "3.csv": "Price\n1"})
    expected = collect_rows(filter_records(read_csv(spark, str(tmp_path))))
    with settings({"spark.sql.files.maxPartitionBytes": "4k"}):
        assert_rows_equal(
            filter_records(read_csv(spark, str(tmp_path), whole_file_bytes=100)),
            expected,
        )
    assert len(expected) == 6001


@pytest.mark.parametrize("braces", [1, 13, json_split.BRACES_PER_PIECE])
def test_split_json_read_matches_whole_file_read(
    spark, tmp_path, settings, monkeypatch, braces
):
    monkeypatch.setattr(json_split, "BRACES_PER_PIECE", braces)
    notes = [
        '},{"a": 1}',
        "\\",
        '\\"}',
        "{{",
        "é}]",
        {"in": [{"x": "}"}, {"y": {}}]},
        None,
    ]
    records = [{"Item ID": n, "Note": notes[n % len(notes)]} for n in range(700)]
    compact = json.dumps(records, separators=(",", ":"), ensure_ascii=False)
    # These documents are deliberately malformed.
    malformed = [
        compact[:-1],
        compact + "}",
        compact[:9000] + '"' + compact[9000:],
        compact.replace("null},{", "null}{", 1),
        ",{}]",
    ]
    texts = [
        compact,
        json.dumps(records, indent=2),
        *malformed,
        *(file["content"] for file in tables()["order_files"]),
    ]
    create_source(tmp_path, "json", {f"{i}.json": text for i, text in enumerate(texts)})
    expected_df = read_json(spark, str(tmp_path))
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        assert_rows_equal(
            read_json(spark, str(tmp_path), whole_file_bytes=0),
            collect_rows(expected_df),
        )
    assert filter_records(expected_df).filter("_file_id < 7").count() == 1400


@pytest.mark.parametrize("whole_file_bytes", [0, 2**40])
def test_reads_compressed_json_and_large_records_above_and_below_split_threshold(
    spark, tmp_path, whole_file_bytes
):
    documents = [
        [{"n": n} for n in range(5000)],
        [{"n": "}" * 3000 + "x" * 2**22}, {"n": 1}],
        {"n": "é"},
    ]
    files = {
        f"{i}.json.gz": gzip.compress(json.dumps(document).encode())
        for i, document in enumerate(documents)
    }
    # Files 3 and 4 are deliberately malformed.
    files |= {
        "3.json.gz": gzip.compress(b'{"n": 1'),
        "4.json.gz": gzip.compress(b"[{}]}"),
        "5.json": "\ufeff[{}]",
    }
    create_source(tmp_path, "json", files)
    df = read_json(spark, str(tmp_path), whole_file_bytes)
    expected = [
        *((0, n + 1, len(str(n))) for n in range(5000)),
        (1, 1, 3000 + 2**22),
        (1, 2, 1),
        (2, 1, 1),
    ]
    expected += [(3, None, None), (4, None, None), (5, 1, None)]
    assert_rows_equal(
        df.selectExpr("_file_id", "_record_no", "length(get(_values, 0))"), expected
    )


def test_oversized_record_raises_error_with_file_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(json_split, "LONGEST_TEXT", 100)
    create_source(tmp_path, "json", {"large.json": json.dumps([{"n": "x" * 200}])})
    with pytest.raises(Exception, match="large.json are too large"):
        read_json(spark, str(tmp_path), whole_file_bytes=0).collect()


@pytest.mark.parametrize("encoding", ["ISO-8859-1", "UTF-16", "UTF-16LE"])
@pytest.mark.parametrize("whole_file_bytes", [0, 2**40])
def test_non_utf8_csv_preserves_per_file_headers(
    spark, tmp_path, encoding, whole_file_bytes
):
    first, second = (
        text.encode(encoding) for text in ("Größe;Name\r\n1;Émile\r\n", 'Name\n"a;ÿ"')
    )
    create_source(tmp_path, "csv", {"1.csv": first, "2.csv.gz": gzip.compress(second)})
    df = read_csv(
        spark, str(tmp_path), ";", encoding=encoding, whole_file_bytes=whole_file_bytes
    )
    assert_rows_equal(
        df.select("_names", "_values"),
        [(["Größe", "Name"], ["1", "Émile"]), (["Name"], ["a;ÿ"])],
    )


@pytest.mark.parametrize(
    ("format", "content", "options"),
    [
        (
            "csv",
            'Item ID,Price,Pack\n"a ""b""\nc",2,6\n',
            {"header": True, "inferSchema": True, "escape": '"', "multiLine": True},
        ),
        (
            "json",
            '[\n{"Item ID": "a \\"b\\"\\nc",\n"Price": 2, "Pack": 6}\n]',
            {"multiLine": True},
        ),
    ],
)
def test_uniform_source_accepts_spark_options_and_infers_types(
    warehouse, tmp_path, format, content, options
):
    source = create_source(
        tmp_path, format, {f"items.{format}": content}, options=options, uniform=True
    )
    assert collect_data_rows(load_source(warehouse, source)) == [('a "b"\nc', 2.0, 6)]


def test_other_formats_use_native_spark_readers_and_writers(spark, warehouse, tmp_path):
    spark.createDataFrame([("a", 2)], list(COLUMNS)).write.parquet(str(tmp_path / "in"))
    source = Source(
        "items",
        "parquet",
        str(tmp_path / "in"),
        COLUMNS,
        Target("items", str(tmp_path / "out"), "orc"),
    )
    table = load_source(warehouse, source)
    assert collect_rows(spark.table(table.name).select("Item_ID", "Price")) == [
        ("a", 2.0)
    ]
    assert list((tmp_path / "out").rglob("*.orc"))


def test_write_modes(warehouse, tmp_path):
    source = create_source(tmp_path, "csv", {"1.csv": "Item ID\na"})

    def load_and_count(mode, load_id=None):
        source_with_mode = replace(source, target=replace(source.target, mode=mode))
        return load_source(warehouse, source_with_mode, "drop", load_id).read().count()

    assert load_and_count("errorifexists") == 1
    assert (
        load_and_count("append", "x")
        == load_and_count("append", "x")
        == load_and_count("ignore")
        == 2
    )
    assert load_and_count("overwrite") == 1
    with pytest.raises(FileExistsError):
        load_and_count("errorifexists")
    with pytest.raises(ValueError, match="Write mode"):
        load_and_count("merge")


def test_column_name_collision_across_files_fails_load(spark, tmp_path):
    source = create_source(
        tmp_path, "csv", {"1.csv": "Pack Size\n1", "2.csv": "Pack-Size\n2"}
    )
    with pytest.raises(ValueError, match="collide"):
        read_source(spark, source)


@pytest.mark.parametrize(
    ("extras", "values"), [("keep", ["a", "b"]), ("null", [None, None])]
)
def test_append_adds_separate_column_when_name_differs_only_by_case(
    warehouse, tmp_path, extras, values
):
    for name, content in [("first", "Note\na"), ("second", "note,Note\nb,")]:
        source = create_source(tmp_path / name, "csv", {"1.csv": content})
        df = load_source(
            warehouse,
            replace(source, target=replace(source.target, mode="append")),
            extras,
        ).read()
    extra_columns_df = df.select(*get_data_columns(df)[len(COLUMNS) :])
    assert list(map(own_name, extra_columns_df.schema)) == ["Note", "note"]
    assert_rows_equal(extra_columns_df, [(values[0], None), (None, values[1])])


def test_non_string_json_values_are_preserved_verbatim(spark):
    values = [
        *("1.50", "-1E+2", "true", "{}", "[ ]", "9" * 2000),
        '{"rate": 1.50,\n\t"big": 12345678901234567890.123, "e": 1E3, "s": "}: 3 \\u00e9 \\" ]"}',
        '{"n": ' * 20 + "1" + "}" * 20,
        "[" * 1500 + "]" * 1500,
    ]
    record = (
        "{"
        + ", ".join(f'"k{n}:[" : {value} ' for n, value in enumerate(values))
        + ', "text": "x: [5"}'
    )
    files_df = spark.createDataFrame(
        [(1, record), (2, f"[{record},\n{record}]")], ["file_id", "content"]
    )
    assert (
        collect_rows(decode_json(files_df).select("_values"))
        == [([*values, "x: [5"],)] * 3
    )


@pytest.mark.parametrize(
    ("from_1904", "days"),
    [
        (False, ["2021-03-05", "1900-02-28", None]),
        (True, ["2025-03-06", "1904-02-29", "1904-03-01"]),
    ],
)
def test_typed_cells_decode_as_dates_only_with_date_format(spark, from_1904, days):
    format_codes = ["d/m/yy h:mm", "0.0 &quot;days&quot;;[Red]\\d", "[h]:mm"]
    number_formats = "".join(
        f'<numFmt numFmtId="{n}" formatCode="{code}"/>'
        for n, code in enumerate(format_codes, 164)
    )
    cell_formats = "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 164, 165, 166))
    cells = [
        (1, 44260),
        (1, 59),
        (1, 60),
        (2, 44260.999988426),
        (3, 44260),
        (4, 1.5),
        (0, "1.2E3"),
        (1, 1e9),
    ]
    row = "".join(f'<c s="{style}"><v>{value}</v></c>' for style, value in cells)
    content = build_workbook(
        {"Data": f"{build_rows_xml(['abcdefgh'])}<row>{row}</row>"},
        styles=f"<numFmts>{number_formats}</numFmts><cellXfs>{cell_formats}</cellXfs>",
        from_1904=from_1904,
    )
    decoded_df = decode_workbooks(
        spark.createDataFrame([(1, content)], ["file_id", "content"]),
        "Data",
        typed=True,
    )
    assert decoded_df.first()["_values"] == [
        *days,
        f"{days[0]} 23:59:59",
        "44260",
        "1.5",
        "1200",
        None,
    ]


def test_decodes_all_workbook_cell_types(spark):
    cells = (
        '<c t="b"><v>1</v></c><c t="e"><v>#VALUE!</v></c><c t="str"><f>A1</f><v>sum</v></c><c><v>02134.50</v></c>'
        '<c r="F2" t="s"><v>0</v></c><c t="inlineStr"><is><t>a_x000D_b_x005F_x0041_</t></is></c>'
    )
    shared_strings = "<si><t>東京</t><rPh><t>x</t></rPh></si>"
    content = build_workbook(
        {"Other": "", "Data": f"{build_rows_xml(['abcdefg'])}<row>{cells}</row>"},
        shared_strings,
    )
    decoded_df = decode_workbooks(
        spark.createDataFrame([(1, content)], ["file_id", "content"]), "Data"
    )
    assert decoded_df.first()["_values"] == [
        "TRUE",
        "#VALUE!",
        "sum",
        "02134.50",
        None,
        "東京",
        "a\rb_x0041_",
    ]


def test_corrupt_workbooks_do_not_fail_job(spark):
    # Simulate corruption by overwriting each byte in turn.
    valid = build_workbook({"Data": build_rows_xml([["n"], [1]])})
    corrupted = [
        valid[:i] + bytes([value]) + valid[i + 1 :]
        for i in range(len(valid))
        for value in (1, 12, 14, 255)
    ]
    decoded_df = decode_workbooks(
        spark.createDataFrame(enumerate(corrupted), ["file_id", "content"]), "Data"
    )
    results = collect_rows(decoded_df.select("_damaged", "_values"))
    assert len(results) == len(corrupted) and all(
        result in [(True, None), (False, ["1"])] for result in results
    )


def test_large_sheet_record_numbers_continue_across_batches(spark):
    content = build_workbook(
        {"Data": build_rows_xml([["n"], *([n] for n in range(1, 20_002))])}
    )
    decoded_df = decode_workbooks(
        spark.createDataFrame([(1, content)], ["file_id", "content"]), "Data"
    )
    assert collect_rows(decoded_df.select("_record_no", "_values")) == [
        (n, [str(n)]) for n in range(1, 20_002)
    ]


def test_land_archive_restores_exact_bytes_and_is_idempotent(spark, tmp_path):
    source = create_source(tmp_path / "drop zone", "xlsx", {})
    archive_df = spark.createDataFrame(
        [(1, b"\x00\xff\n"), (-2, b"")], "file_id long, content binary"
    )
    land_archive(archive_df, source)
    land_archive(archive_df, source)
    restored = {
        path.name: path.read_bytes() for path in (tmp_path / "drop zone").iterdir()
    }
    assert restored == {"1.xlsx": b"\x00\xff\n", "-2.xlsx": b""}
