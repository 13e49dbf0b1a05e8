"""Directory-style reports on small made-up inputs, checked against brute-force versions."""

import json
from datetime import date, datetime
from decimal import Decimal


from innledger.operators import frontdesk, revenue
from innledger.sources.activity import activity_feed


def test_dish_report_matches_brute_force(spark):
    covers = spark.createDataFrame([(1, datetime(2024, 1, 1)), (2, datetime(2024, 1, 2)), (3, datetime(2023, 1, 1))],
                                   "cover_id long, cover_ts timestamp_ntz")
    menu = spark.createDataFrame([(10, "Made-up Soup"), (11, "Made-up Soup"), (12, "Made-up Tea")], "menu_id long, name string")
    items = spark.createDataFrame([
        (1, 10, "RES", Decimal("2"), Decimal("100"), Decimal("200")),
        (2, 11, "RES", Decimal("1"), None, Decimal("90")),
        (2, 12, "BAR", Decimal("3"), Decimal("50"), Decimal("150")),
        (3, 12, "BAR", Decimal("1"), Decimal("50"), Decimal("50")),
    ], "cover_id long, menu_id long, outlet string, quantity decimal(12,2), price decimal(18,2), amount decimal(18,2)")
    got = {(r["dish"], r["outlet"]): (r["quantity"], r["avg_price"], r["amount"])
           for r in revenue.dish_report(items, menu, covers, date(2024, 1, 1), date(2024, 12, 31)).collect()}
    ip, mp, cp = items.toPandas(), menu.toPandas(), covers.toPandas()
    cp = cp[(cp.cover_ts >= "2024-01-01") & (cp.cover_ts < "2025-01-01")]
    j = ip.merge(cp, on="cover_id").merge(mp, on="menu_id")
    j["price"] = j["price"].fillna(Decimal(0))
    want = {}
    for (dish, outlet), g in j.groupby(["name", "outlet"]):
        want[(dish, outlet)] = (sum(g.quantity), sum(g.price) / len(g), sum(g.amount))
    assert set(got) == set(want)
    for k, (q, a, m) in want.items():
        assert got[k][0] == q and got[k][2] == m and abs(float(got[k][1]) - float(a)) < 0.006


def test_activity_feed_decodes_nested_json(spark):
    inner = {"GetDataResult": [{"title": "Made-up check-in", "msg": "Room 101", "entryby": "clerk"}, {"title": "x"}]}
    rows = [(1, 1, json.dumps({"d": json.dumps(inner)})), (2, 4, json.dumps({"d": json.dumps({"GetDataResult": []})}))]
    df = spark.createDataFrame(rows, "feed_id long, type int, payload string")
    out = [r.asDict() for r in activity_feed(df).collect()]
    assert [(o["label"], o["position"], o["title"], o["timeago"]) for o in out] == [
        ("Check-in / Check-out", 0, "Made-up check-in", ""), ("Check-in / Check-out", 1, "x", "")]


def test_lost_and_found_roles_and_labels(spark):
    items = spark.createDataFrame([
        (1, "Lobby", datetime(2024, 1, 2), "Made-up umbrella", 1, None, 5, 6),
        (2, None, datetime(2024, 1, 3), None, 9, None, 6, None),
    ], "item_id long, location string, found_ts timestamp_ntz, description string, status int, dept_id long, found_by long, handed_to long")
    users = spark.createDataFrame([(5, "Made-up Finder"), (6, "Made-up Keeper")], "user_id long, name string")
    out = [r.asDict() for r in frontdesk.lost_and_found(items, users).collect()]
    assert [o["item_id"] for o in out] == [2, 1]
    assert out[1]["status_label"] == "Handed Over" and out[1]["found_by"] == "Made-up Finder" and out[1]["handed_to"] == "Made-up Keeper"
    assert out[0]["status_label"] == "Unknown" and out[0]["handed_to"] == ""


def test_active_agents_and_room_type_rates(spark):
    agents = spark.createDataFrame([
        (1, "Made-up B Travels", True), (2, "Made-up A Treks", None), (3, "Made-up C Tours", False)],
        "agent_id long, company string, is_inactive boolean")
    for c in ("contact_name", "code", "email", "phone", "mobile"):
        agents = agents.withColumn(c, agents.company.substr(1, 0))
    for c in ("credit_limit", "fd_balance", "fb_balance"):
        agents = agents.withColumn(c, agents.agent_id.cast("decimal(18,2)"))
    agents = agents.withColumn("commission_pct", agents.agent_id.cast("decimal(5,2)"))
    assert [r["agent_id"] for r in frontdesk.active_agents(agents).collect()] == [2, 3]
    types = spark.createDataFrame([(7, 2, "Made-up Double", None, None, None), (8, 1, "Made-up Single", Decimal(1), None, "USD")],
                                  "type_id long, seq int, name string, rate_single decimal(18,2), rate_double decimal(18,2), currency string")
    types = types.withColumn("code", types.name).withColumn("rate_triple", types.rate_double)
    out = frontdesk.room_type_rates(types).collect()
    assert [(r["seq"], r["currency"], r["rate_double"]) for r in out] == [(1, "USD", 0), (2, "NRS", 0)]


def test_report_json_groups_orders_and_formats(spark):
    from innledger.sources.export import report_json

    rows = [(1, 2, date(2024, 1, 2), datetime(2024, 1, 2, 9, 5), "Made-up B", None),
            (1, 1, date(2024, 1, 1), datetime(2024, 1, 1, 8, 0), "Made-up A", Decimal("1.50")),
            (2, 1, None, None, None, Decimal("2.00"))]
    df = spark.createDataFrame(rows, "k long, n int, d date, ts timestamp_ntz, s string, amt decimal(18,2)")
    docs = {r["k"]: (json.loads(r["doc"]), r["line_count"]) for r in report_json(df, ["k"], ["d", "ts", "s", "amt"], ["n"]).collect()}
    assert docs[1][1] == 2 and docs[2][1] == 1
    assert docs[1][0] == {"k": 1, "lines": [
        {"d": "2024-01-01", "ts": "2024-01-01 08:00:00", "s": "Made-up A", "amt": 1.5},
        {"d": "2024-01-02", "ts": "2024-01-02 09:05:00", "s": "Made-up B", "amt": None}]}
    assert docs[2][0]["lines"] == [{"d": None, "ts": None, "s": None, "amt": 2.0}]
