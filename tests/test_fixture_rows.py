"""Golden tests on small hand-made inputs covering every place the two reading rules differ.

All names and values below are invented for the tests.
"""

import glob

import pyarrow.orc as orc
import pytest
from pyspark.sql.utils import AnalysisException

from onomast.plans import table_rules
from onomast.sources.clean_table import create_clean_table
from onomast.sources.workspace import fresh_table_name

BASIC = [
    "ada;f;english,german;1.5",
    "bruno;m;german,italian,french;0",
    "camille;m,f;french;2.25",
    "dora;f;greek;0",
]

EDGE = [
    "ada;f;english, german;1.5",
    "bruno;m;old norse;0",
    "camille;m, f;french,;2",
    "dora;f;;0",
    ";;greek;",
    "eli;m,;,;n/a",
    "fay;F;french,,french;3;extra",
    "gus;m;\\N;\\N",
    '"hal;m;,greek;4',
    "ada;f;a,a,a,a,a,a,a,a,a,a;0",
]

SHORT = ["ivy;f;;", "jon;m;irish", "kim", "", ";;;"]


def lines_of(spark, values):
    rows = [(i, "file-a", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, source_file string, line_no long, value string")


def pairs(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return sorted(pairs(df), key=lambda r: tuple("" if x is None else str(x) for x in r))


def float32(x):
    import struct

    return struct.unpack("f", struct.pack("f", x))[0]


def test_table_rules_on_untidy_rows(spark):
    lines = lines_of(spark, EDGE)
    assert pairs(table_rules.clean_rows_from_lines(spark, lines))[:6] == [
        ("ada", ["f"], ["english", " german"], 1.5),
        ("bruno", ["m"], ["old norse"], 0.0),
        ("camille", ["m", " f"], ["french", ""], 2.0),
        ("dora", ["f"], None, 0.0),
        (None, None, ["greek"], None),
        ("eli", ["m", ""], ["", ""], None),
    ]
    clean = spark.table(table_rules.load_lines(spark, lines))
    assert as_set(table_rules.origin_counts(clean)) == as_set_rows(
        [("", 5), (" german", 1), ("a", 10), ("english", 1), ("french", 3), ("greek", 2), ("old norse", 1)]
    )
    assert as_set(table_rules.origin_size_histogram(clean)) == as_set_rows(
        [(None, 2), ("x=1", 2), ("x=10", 1), ("x=2", 4), ("x=3", 1)]
    )
    shares = dict(pairs(table_rules.gender_shares(clean)))
    assert shares == pytest.approx(
        {"": 9.090909090909092, " f": 9.090909090909092, "F": 9.090909090909092, "f": 27.272727272727273, "m": 45.45454545454545},
        rel=1e-15,
    )


def as_set_rows(rows):
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


def test_second_load_doubles_rows(spark):
    lines = lines_of(spark, EDGE)
    table = table_rules.load_lines(spark, lines)
    table_rules.load_lines(spark, lines, table)
    assert spark.table(table).count() == 20
    counts = dict(pairs(table_rules.origin_counts(spark.table(table))))
    assert counts["a"] == 20


def test_strict_table_creation_refuses_an_existing_table(spark):
    name = create_clean_table(spark, fresh_table_name("strict"))
    assert create_clean_table(spark, name) == name
    with pytest.raises(AnalysisException):
        create_clean_table(spark, name, if_absent=False)
    orc = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Provider'").first().data_type
    assert orc == "orc"


def test_clean_table_files_are_uncompressed_orc(spark):
    table = table_rules.load_lines(spark, lines_of(spark, EDGE))
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    files = glob.glob(location.removeprefix("file:") + "/*.orc")
    assert files
    assert {orc.ORCFile(f).compression for f in files} == {"UNCOMPRESSED"}
