"""Replay and extract projections keep absent keys absent and nulls null."""

import json

from conftest import docs_frame

# Made-up stored events.
DOCS = [
    json.dumps({"_id": {"$oid": "5EEDDD615EA1000001000001"}, "time_stamp": 5, "current_url": "u",
                "collection": "c", "ip": "1.2.3.4", "cart_products": [], "option": [{"option_label": "żółć"}]},
               ensure_ascii=False),
    json.dumps({"_id": "legacy-1", "referrer_url": None, "current_url": "v", "collection": "c"}),
    "not json",
]


def test_landing_table_keeps_odd_event_types(spark, tmp_path):
    from clickflow.plans.store import read_landing_table, write_landing_table

    kinds = ["", " ", "checkout_success ", "Checkout-Success", None]
    lines = docs_frame(spark, [json.dumps({"_id": f"i{n}", "collection": k}) for n, k in enumerate(kinds)])
    path = str(tmp_path / "landing")
    write_landing_table(lines, path)
    write_landing_table(lines, path)
    got = {r._id: r.collection for r in read_landing_table(spark, path).collect()}
    assert got == {f"i{n}": k for n, k in enumerate(kinds)}
