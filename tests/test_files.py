"""Round trips through the file sinks and sources."""

import zipfile
from decimal import Decimal
from pathlib import Path

from quarterbook.sinks.archives import write_period_archives
from quarterbook.sinks.delimited import write_single_csv

LINES = [
    ("x/2024/1T2024.zip", "1T2024.csv", 1, "A;B"),
    ("x/2024/1T2024.zip", "1T2024.csv", 2, "1;2\r"),
    ("x/2024/1T2024.zip", "1T2024.csv", 3, ""),
    ("x/2024/1T2024.zip", "dados/extra.csv", 1, "só texto"),
    ("x/2024/2T2024.zip", "1T2024.csv", 1, "C;D"),
    ("x/2024/2T2024.zip", "1T2024.csv", 2, '"a;b";"c""d"'),
]


def test_single_csv_format(spark, scratch):
    df = spark.createDataFrame(
        [("b; x", " SP ", Decimal("1.5"), 2.005, 2), ('a"q', None, Decimal("-3"), None, 1), ("", "RJ", None, 1.0, 3)],
        "name string, uf string, total decimal(20,2), dev double, position int",
    )
    path = write_single_csv(spark, df, f"{scratch}/out.csv", order_by=["position"], hidden=["position"])
    text = Path(path.replace("file:", "")).read_text(encoding="utf-8")
    assert text.endswith("\n")
    assert text[:-1].split("\n") == [
        "name;uf;total;dev",
        '"a""q";;-3.00;',
        '"b; x"; SP ;1.50;2.01',
        ";RJ;;1.00",
    ]


def test_period_archives(spark, scratch):
    rows = spark.createDataFrame(
        [(2024, 1, "a", Decimal("1.5")), (2024, 1, "b", Decimal("2")), (2023, 4, "c;d", Decimal("-1"))],
        "year smallint, quarter smallint, name string, amount decimal(20,2)",
    )
    manifest = sorted(tuple(r) for r in write_period_archives(spark, rows, scratch).collect())
    assert manifest == [
        (2023, 4, "consolidado_2023_4.zip", "consolidado_2023_4.csv", 1),
        (2024, 1, "consolidado_2024_1.zip", "consolidado_2024_1.csv", 2),
    ]
    with zipfile.ZipFile(Path(scratch, "consolidado_2023_4.zip")) as z:
        assert z.infolist()[0].compress_type == zipfile.ZIP_DEFLATED
        assert z.read("consolidado_2023_4.csv").decode() == 'year;quarter;name;amount\n2023;4;"c;d";-1.00\n'
    assert not [p for p in Path(scratch).iterdir() if ".tmp-" in p.name]


def test_single_csv_without_order_keeps_header_first(spark, scratch):
    df = spark.range(0, 5000, numPartitions=9).selectExpr("id", "cast(id as decimal(20,2)) as amount")
    path = write_single_csv(spark, df, f"{scratch}/plain.csv")
    lines = Path(path.replace("file:", "")).read_text(encoding="utf-8").splitlines()
    assert lines[0] == "id;amount"
    assert sorted(lines[1:]) == sorted(f"{i};{i}.00" for i in range(5000))
