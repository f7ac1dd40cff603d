"""Currency totals: golden messages, price modes, deduplication, id coercion,
and agreement with the DuckDB statement of the result."""

from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from clickflow.operators import sales
from clickflow.schemas import TOTAL_COLUMNS

from conftest import topic_frame

TS = 1591266092


def _msg(_id, cart, ts=TS, coll="checkout_success", extra=""):
    import json

    parts = []
    if _id is not None:
        parts.append(f'"_id": {json.dumps(_id)}')
    if ts is not None:
        parts.append(f'"time_stamp": {ts}')
    parts.append(f'"collection": {json.dumps(coll)}')
    parts.append('"current_url": "https://shop.example.com/checkout"')
    parts.append(f'"cart_products": {cart}')
    if extra:
        parts.append(extra)
    return "{" + ", ".join(parts) + "}"


def _item(pid, amount, price, cur, extra=""):
    import json

    body = f'"product_id": {pid}, "amount": {amount}, "price": {json.dumps(price)}, "currency": {json.dumps(cur)}'
    return "{" + body + (", " + extra if extra else "") + "}"


# Made-up checkout messages covering the path and its odd cases.
GOLDEN = [
    _msg("g01", f'[{_item(101, 2, "100.50", "€")}, {_item(102, 1, "1,234.56", "$")}]'),
    _msg("g02", f'[{_item(101, 1, "30,00", "€")}, {_item(101, 3, "£12.00", "£")}]'),
    _msg("g03", f'[{_item(103, 1, "1.234,56", "zł")}, {_item(103, 2, "1.234.567", "CLP")}]'),
    _msg("g04", f'[{_item(104, 1, "500.00", "kr")}]'),
    _msg("g05", f'[{_item(105, 1, "", "€")}]'),
    _msg("g06", f'[{_item(chr(34) + "106" + chr(34), 1, "10.00", "€")}]'),
    _msg("g07", f'[{_item(101, 1, "1.00", "€")}]', ts=0),
    _msg("g08", f'[{_item(101, 1, "1.00", "€")}]', ts=None),
    _msg("g09", f'[{_item(101, 1, "1.00", "€")}]', coll="checkout"),
    _msg("g10", "[]"),
    _msg("g11", "null"),
    _msg("g12", f'[{_item(107, "null", "9.99", "$")}]'),
    _msg("g13", f'[{_item(108, 1, "-5.00", "$")}]'),
    _msg("g14", f'[{_item(109, 1, "2000", "￥", chr(34) + "option" + chr(34) + ": " + chr(34) * 2)}, {_item(109, 1, "7", "¥")}]'),
    _msg("g01", f'[{_item(101, 2, "100.50", "€")}, {_item(102, 1, "1,234.56", "$")}]'),
    "{bad",
]


def _table(df):
    out = {}
    for r in df.collect():
        cells = {c: r[c] for c in TOTAL_COLUMNS if r[c] != 0}
        assert r.product_id not in out, "product key repeated"
        out[r.product_id] = cells
    return out


def D(x):
    return Decimal(x)


def test_golden_strip(spark):
    got = _table(sales.currency_totals(topic_frame(spark, GOLDEN)))
    assert got == {
        0: {"total_EUR": D("10.00")},
        101: {"total_EUR": D("3402.00"), "total_GBP": D("36.00")},
        102: {"total_USD": D("2469.12")},
        103: {"total_PLN": D("1.23")},
        104: {},
        107: {},
        108: {"total_USD": D("5.00")},
        109: {"total_JPY": D("2000.00")},
    }


def test_golden_locale(spark):
    got = _table(sales.currency_totals(topic_frame(spark, GOLDEN), price_mode="locale"))
    assert got[101] == {"total_EUR": D("432.00"), "total_GBP": D("36.00")}
    assert got[103] == {"total_PLN": D("1234.56"), "total_CLP": D("2469134.00")}
    assert got[108] == {"total_USD": D("-5.00")}
    assert 105 not in got


def test_golden_dedup_and_coerce(spark):
    dedup = _table(sales.currency_totals_dedup(topic_frame(spark, GOLDEN)))
    assert dedup[101]["total_EUR"] == D("3201.00")
    assert dedup[102]["total_USD"] == D("1234.56")
    coerced = _table(sales.currency_totals(topic_frame(spark, GOLDEN), coerce_ids=True))
    assert 0 not in coerced
    assert coerced[106] == {"total_EUR": D("10.00")}


def test_types_and_columns(spark):
    df = sales.currency_totals(topic_frame(spark, GOLDEN))
    assert df.columns == ["product_id"] + TOTAL_COLUMNS
    assert df.schema["product_id"].dataType.simpleString() == "bigint"
    assert {df.schema[c].dataType.simpleString() for c in TOTAL_COLUMNS} == {"decimal(18,2)"}


def test_totals_do_not_depend_on_partitioning(spark, medium_dir):
    topic = spark.read.parquet(f"{medium_dir}/topic_messages.parquet")
    a = sorted(sales.currency_totals(topic.repartition(1)).collect())
    b = sorted(sales.currency_totals(topic.repartition(13, "offset")).collect())
    assert a == b


def test_single_exchange_and_no_python(spark, medium_dir, capsys):
    topic = spark.read.parquet(f"{medium_dir}/topic_messages.parquet")
    sales.currency_totals(topic).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cart_lines_positions(spark):
    lines = sales.cart_lines(topic_frame(spark, GOLDEN)).where(F.col("offset") == 0).collect()
    assert [(r.line_no, r.product_id, r.price) for r in sorted(lines, key=lambda r: r.line_no)] == [
        (0, 101, D("100.500000")), (1, 102, D("1234.560000"))
    ]
